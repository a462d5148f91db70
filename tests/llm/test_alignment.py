"""Test tokenizer alignment against a reference that tokenizes and aligns each full text."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from quaytally.llm import alignment, encoding
from tests.brute_force import assert_rows_equal, table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_df,
    prose,
    with_clashing_columns,
    write_tables,
)


@cache
def tokenizers() -> tuple[Tokenizer, SentencePieceProcessor]:
    a_tokenizer = Tokenizer.from_file(encoding.resolve_tokenizer_path(alignment.A_FILE))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(
        model_file=encoding.resolve_tokenizer_path(alignment.B_FILE)
    )


def compute_expected_groups(text: str | None) -> list[tuple[list[int], list[int], int]]:
    """Return the A token IDs, B token IDs and byte length of each alignment group."""
    if not text:
        return []
    a_tokenizer, b_tokenizer = tokenizers()
    a_tokens = a_tokenizer.encode(" " + text, add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, b_tokenizer.id_to_piece(b_ids))
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return []
    # A byte-level token has one character per byte.
    assert set("".join(a_tokens.tokens)) <= set(pre_tokenizers.ByteLevel.alphabet())
    a_ends, b_ends = (
        list(accumulate(map(len, side))) for side in (a_tokens.tokens, b_bytes)
    )
    boundaries = sorted(set(a_ends) & set(b_ends))

    def group_ids(ids, ends):
        indexed_ids = zip(np.searchsorted(boundaries, ends).tolist(), ids)
        return [
            [token_id for _, token_id in group]
            for _, group in groupby(indexed_ids, lambda x: x[0])
        ]

    sizes = np.diff([0, *boundaries]).tolist()
    return list(
        zip(
            group_ids(a_tokens.ids, a_ends),
            group_ids(b_ids, b_ends),
            sizes,
            strict=True,
        )
    )


def compute_expected_results(docs: list[tuple]) -> list[dict]:
    groups_per_doc = [compute_expected_groups(text) for _, text, *_ in docs]
    links_per_doc = [
        Counter((x, y) for a, b, _ in groups for x in a for y in b)
        for groups in groups_per_doc
    ]
    doc_counts = Counter(pair for links in links_per_doc for pair in links)
    max_counts = Counter()
    for (a_id, _), count in doc_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)

    def hash_groups(groups) -> str:
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group[:2]) for group in groups
        )
        return serialized and hashlib.sha256(serialized.encode()).hexdigest()

    return [
        {
            "doc_id": doc[0],
            "n_a": sum(len(a) for a, _, _ in groups),
            "n_b": sum(len(b) for _, b, _ in groups),
            "n_groups": len(groups),
            "n_links": links.total(),
            "n_best": sum(
                n
                for pair, n in links.items()
                if doc_counts[pair] == max_counts[pair[0]]
            ),
            "count_sum": sum(n * doc_counts[pair] for pair, n in links.items()),
            "groups_sha256": hash_groups(groups),
        }
        for doc, groups, links in zip(docs, groups_per_doc, links_per_doc)
    ]


def make_edge_case_documents() -> list[tuple]:
    # Build synthetic texts from the characters and strings that either tokenizer special-cases.
    alphabet = [
        *"aZs7  \n\n\t\r.,;'-)\"\0\x7f\x85\xa0\xd7\xe9\u0301Σ\u2003東É!#ß\ufb01\ufffd"
    ]
    alphabet += [
        "\N{SHIP}",
        "'ll",
        "the",
        "<|endoftext|>",
        "<s>",
        "<unk>",
        "<0x41>",
        "s.",
        "    ",
    ]
    rng = random.Random(12)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(16))) for _ in range(6000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "lower ▁ block",
        "▁",
        "er" * 3000,
        "#" * 9_999,
        "same " * 70,
    ]
    return [*enumerate(texts), (None, prose(1)), (3, prose(1))]


def test_alignment_matches_reference(corpus):
    spark, data_dir = corpus
    docs = [(doc["doc_id"], doc["text"]) for doc in table(data_dir, "documents")]
    assert_rows_equal(
        alignment.align_tokenizers(spark, data_dir), compute_expected_results(docs)
    )


def test_edge_cases_match_reference_with_small_batches(
    spread_spark, tmp_path, monkeypatch
):
    batch_sizes = {
        "TOKENS_PER_RUN": 3000,
        "PAIRS_PER_BATCH": 1500,
        "WORDS_PER_CALL": 999,
    }
    for name, value in batch_sizes.items():
        monkeypatch.setattr(alignment, name, value)
    monkeypatch.setattr(alignment, "PORTION_BYTES", 50_000)
    docs = make_edge_case_documents()
    expected = compute_expected_results(docs)
    assert max(row["n_links"] for row in expected) > 1_000_000
    data_dir = write_tables(tmp_path, documents=docs)
    assert_rows_equal(alignment.align_tokenizers(spread_spark, data_dir), expected)
    partial_broadcast_df = alignment.align_tokenizers(
        spread_spark, data_dir, max_broadcast_pairs=200
    )
    assert_rows_equal(partial_broadcast_df, expected)


@pytest.mark.parametrize("by_word", [True, False])
def test_align_tokens_returns_ids_and_spans(spread_spark, by_word):
    docs = make_edge_case_documents()[5000:]
    docs_df = with_clashing_columns(make_df(spread_spark, docs))
    row_counts = Counter(
        (row.doc_id, *(tuple(np.frombuffer(packed, "<u4")) for packed in row[1:]))
        for row in alignment.align_tokens(docs_df, by_word=by_word).collect()
    )
    for doc_id, text in docs:
        a, b, sizes = (
            zip(*groups) if (groups := compute_expected_groups(text)) else [(), (), ()]
        )
        ids = (
            tuple(token_id for group in side for token_id in group) for side in (a, b)
        )
        row_counts[doc_id, *ids, tuple(map(len, a)), tuple(map(len, b)), sizes] -= 1
    assert not any(row_counts.values())


def test_join_and_broadcast_scores_match_including_unseen_pairs(spread_spark):
    aligned_df = alignment.align_tokens(
        make_df(spread_spark, make_edge_case_documents()[5500:])
    ).checkpoint()
    counts_df = alignment.count_links(
        aligned_df.filter(F.col("doc_id") % 2 == 0)
    ).checkpoint()
    aligned_df = aligned_df.withColumns(
        {name: F.lit(7) for name in ("row", "kept", "scores", "rare")}
    )
    joined, mixed, broadcast = (
        Counter(alignment.score_links(aligned_df, counts_df, limit).collect())
        for limit in (0, 60, 10**6)
    )
    assert joined == mixed == broadcast and any(
        row.count_sum < row.n_links for row in joined
    )
    assert {(row["row"], row.kept, row.scores, row.rare) for row in mixed} == {
        (7, 7, 7, 7)
    }


@pytest.mark.parametrize("limit, common", [(0, 0), (2, 1), (3, 3), (6, 4), (7, 7)])
def test_broadcasts_only_most_frequent_pairs_within_limit(spark, limit, common):
    doc_counts = [10**12, 500, 500, 2, 1, 1, 1]
    counts_df = spark.createDataFrame(
        list(enumerate(doc_counts)), "pair BIGINT, documents BIGINT"
    )
    frequent_df, rare_df = alignment._split_by_frequency(counts_df, limit)
    assert sorted(row.pair for row in frequent_df.collect()) == [*range(common)]
    assert (rare_df.count() if rare_df else 0) == len(doc_counts) - common


def test_invalid_utf8_yields_no_tokens(spark):
    docs_df = spark.sql("SELECT 1L AS doc_id, CAST(X'61FF62' AS STRING) AS text")
    assert alignment.align_tokens(docs_df).collect() == [(1, b"", b"", b"", b"", b"")]


def test_coalesce_intervals_starts_new_group_when_start_reaches_max_end():
    starts, ends = np.array(
        [[0, 9], [2, 3], [4, 10], [10, 12], [10, 11], [15, 16], [11, 12]]
    ).T
    assert alignment.coalesce_intervals(starts, ends).tolist() == [0, 0, 0, 1, 1, 2, 1]
