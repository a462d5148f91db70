"""Tests for corpus job output schemas, empty input handling and the end-to-end pipeline."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import corpus_pipeline
from quaytally.llm import (
    alignment,
    collocations,
    minhash,
    mixing,
    near_duplicates,
    packing,
    quality_ranking,
    quality_rules,
    search,
    sharding,
    token_files,
    toxicity,
    web_archive,
)
from tests.brute_force import read_latest_version, table
from tests.llm import made_up
from tests.llm.made_up import (
    make_df,
    junk,
    prose,
    with_clashing_columns,
    split_words,
    write_tables,
)

SCORES_SCHEMA = "doc_id BIGINT, held_out BOOLEAN, score DOUBLE, predicted INT"
PIECES_SCHEMA = """doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT,
    sequence_id BIGINT, offset BIGINT"""
LEADING_COLUMN_SCHEMAS = {
    sharding.shard_documents: """doc_id BIGINT, size BIGINT, text_crc32 BIGINT, law STRING,
        shard INT, slot BIGINT, grown_shard INT""",
    web_archive.archive_pages: """page_id BIGINT, payload_bytes BIGINT, payload_digest STRING,
        record_type STRING, refers_to BIGINT""",
    toxicity.score_toxicity: SCORES_SCHEMA,
    quality_ranking.classify_quality: SCORES_SCHEMA,
    search.search_embeddings: "query_id BIGINT, rank INT, vec_id BIGINT, score BIGINT",
    packing.pack_documents: PIECES_SCHEMA,
    quality_rules.check_quality_rules: """doc_id BIGINT, n_words BIGINT, word_chars BIGINT,
        n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT, base_failed BOOLEAN,
        kept BOOLEAN""",
    near_duplicates.group_near_duplicates: "doc_id BIGINT, fingerprint STRING, component_id BIGINT",
    token_files.store_token_ids: "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT",
    mixing.mix_documents: """doc_id BIGINT, size BIGINT, source_size BIGINT, target DOUBLE,
        taken BIGINT""",
    minhash.group_similar_documents: """doc_id BIGINT, n_shingles BIGINT, component_id BIGINT,
        kept BOOLEAN""",
    alignment.align_tokenizers: """doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT,
        n_links BIGINT, n_best BIGINT, count_sum BIGINT, groups_sha256 STRING""",
    collocations.mine_collocations: """lang STRING, rank BIGINT, phrase STRING, a BIGINT, l BIGINT,
        r BIGINT, n BIGINT, score BIGINT""",
    corpus_pipeline.run: PIECES_SCHEMA,
}


@pytest.fixture(scope="module")
def results_on_empty_tables(side_by_side, spark, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def run_job(job):
        result_df = job(spark, empty_dir)
        return result_df.dtypes, result_df.collect()

    return side_by_side(
        test_empty_tables_give_an_empty_result_with_all_columns, run_job
    )


@pytest.mark.parametrize("job", LEADING_COLUMN_SCHEMAS, ids=lambda job: job.__name__)
def test_empty_tables_give_an_empty_result_with_all_columns(
    results_on_empty_tables, job
):
    dtypes, rows = results_on_empty_tables[job.__name__].result()
    expected = [
        (f.name, f.dataType.simpleString())
        for f in StructType.fromDDL(LEADING_COLUMN_SCHEMAS[job])
    ]
    assert dtypes[: len(expected)] == expected and rows == []


@pytest.mark.parametrize(
    "job, expected",
    [
        (minhash.group_similar_documents, [(1, 0, 1, True), (2, 0, 2, True)]),
        (alignment.align_tokenizers, [(1, *[0] * 6, ""), (2, *[0] * 6, "")]),
        (collocations.mine_collocations, []),
    ],
    ids=["minhash", "alignment", "collocations"],
)
def test_handles_corpus_with_only_null_or_empty_text(spark, tmp_path, job, expected):
    data_dir = write_tables(tmp_path, documents=[(1, None), (2, "")])
    assert sorted(job(spark, data_dir).collect()) == expected


def test_pipeline_mixes_clean_deduplicated_documents_and_resumes_after_interruption(
    spark, sample_dir, output_dir, stop_during_write
):
    with stop_during_write("mixing"):
        corpus_pipeline.run(spark, sample_dir, output_dir)
    pieces = corpus_pipeline.run(spark, sample_dir, output_dir).collect()
    assert len(list(Path(output_dir, "near_duplicates").glob("version=*"))) == 1
    rule_filtered, classifier_filtered, deduplicated, mixed = (
        read_latest_version(spark, f"{output_dir}/{name}").collect()
        for name, _ in corpus_pipeline.STAGES[:4]
    )

    word_counts = {
        doc["doc_id"]: len(split_words(doc["text"]))
        for doc in table(sample_dir, "documents")
    }
    labels = {row["doc_id"]: row["quality"] for row in table(sample_dir, "labels")}
    clean_ids = {
        doc_id for doc_id in labels if labels[doc_id] and word_counts[doc_id] >= 50
    }
    retained_ids = {row.doc_id for row in classifier_filtered} & set(labels)
    assert retained_ids <= clean_ids and len(retained_ids) >= 0.98 * len(clean_ids)
    assert (
        set(rule_filtered) >= set(classifier_filtered) > set(deduplicated) >= set(mixed)
    )
    assert len({row.text for row in deduplicated}) == len(deduplicated)

    copy_counts = Counter(row.doc_id for row in mixed)
    assert 1 < max(copy_counts.values()) <= 3
    mixed_word_count = sum(word_counts[row.doc_id] for row in mixed)
    assert mixed_word_count == pytest.approx(
        sum(word_counts[row.doc_id] for row in deduplicated), rel=0.03
    )
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == copy_counts

    # The stage's files preserve the mix order, and each sequence ID is the index of its first piece.
    files = sorted(Path(output_dir).glob("mixing/version=00000002/*.parquet"))
    ordered_ids = [
        n for file in files for n in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    piece_counts = {
        p.doc_id: p.piece + 1 for p in sorted(pieces, key=lambda p: p.piece)
    }
    ordered_pieces = [
        (n, piece) for n in ordered_ids for piece in range(piece_counts[n])
    ]
    assert all(ordered_pieces[p.sequence_id] == p[:2] for p in pieces if p.offset == 0)
    sources = {row.doc_id: row.source for row in mixed}
    assert {sources[n] for n in ordered_ids[: len(ordered_ids) // 2]} == set(
        sources.values()
    )


def test_classifier_rejects_spam_missed_by_rules_without_recomputing_features(
    spark, tmp_path, monkeypatch
):
    def make_numeric_spam(seed: int) -> str:
        words = enumerate(prose(seed).split())
        return " ".join(f"{word} {i * seed}!" if i % 2 else word for i, word in words)

    texts = [
        *map(prose, range(120)),
        *map(junk, range(20)),
        *map(make_numeric_spam, range(1, 41)),
    ]
    labels = [(n, int(n < 120), None) for n in range(160)]
    data_dir = write_tables(tmp_path, documents=list(enumerate(texts)), labels=labels)
    raw_df = spark.read.parquet(f"{data_dir}/documents.parquet")

    rule_filtered_df = corpus_pipeline.apply_quality_rules(spark, raw_df, data_dir)
    assert {row.doc_id for row in rule_filtered_df.collect()} == {
        *range(120),
        *range(140, 180),
    }
    with monkeypatch.context() as patch:
        error_expr = F.raise_error("A text was measured again.").cast("ARRAY<DOUBLE>")
        patch.setattr(quality_ranking, "quality_features", lambda text: error_expr)
        retained_rows = corpus_pipeline.apply_quality_classifier(
            spark, rule_filtered_df, data_dir
        ).collect()
    assert {row.doc_id for row in retained_rows} == set(range(120))

    spark.catalog.dropTempView(corpus_pipeline.MEASURED_VIEW)
    recomputed_df = corpus_pipeline.apply_quality_classifier(
        spark, rule_filtered_df, data_dir
    )
    assert set(recomputed_df.collect()) == set(retained_rows)


def test_stages_handle_edge_case_rows_and_preserve_schema(spread_spark, tmp_path):
    rows = made_up.make_edge_case_documents() + [
        (1000 + n, junk(n), "b") for n in range(12)
    ]
    rows += [
        rows[40],
        rows[40],
        (None, prose(700), None),
        (rows[41][0], prose(701), None),
    ]
    labels = [(n, int(n < 1000), None) for n in range(-100, 1100)]
    data_dir = write_tables(tmp_path, documents=rows, labels=labels)
    docs_df = with_clashing_columns(make_df(spread_spark, rows))

    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spread_spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes
        assert set() < {row[:3] for row in result_df.collect()} < set(rows)
    pieces = corpus_pipeline.pack_into_sequences(
        spread_spark, docs_df, data_dir
    ).collect()
    assert Counter(p.doc_id for p in pieces if p.piece == 0) == Counter(
        row[0] for row in rows
    )
