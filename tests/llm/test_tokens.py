"""Test that token files and packed sequences match the tokenizer's output for each full text."""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from quaytally.llm import encoding, packing, token_files
from tests.brute_force import assert_rows_equal, table
from tests.llm.made_up import make_df, prose, with_clashing_columns


@cache
def load_tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))


def encode(text: str | None, file: str, eos_id: int) -> list[int]:
    return [
        *load_tokenizer(file).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def encode_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def check_sequence_lengths(pieces) -> list[int]:
    """Assert that the pieces of each sequence are contiguous and return the sequence lengths."""
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    return list(sequence_lengths.values())


@pytest.mark.parametrize(
    "file", ["byte_bpe_50k.json", "word_bpe_49k.json", "prefixing.json"]
)
def test_per_word_encoding_matches_full_text_encoding(
    spark, tmp_path, monkeypatch, file
):
    if file == "prefixing.json":
        # This tokenizer adds a prefix space to each input, so it cannot encode word by word.
        tokenizer = Tokenizer.from_str(load_tokenizer("byte_bpe_50k.json").to_str())
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
        tokenizer.save(file := str(tmp_path / file))
        with pytest.raises(ValueError, match="other ids for words"):
            encoding.make_document_encoder(spark, file, 9, by_word=True)
    monkeypatch.setattr(encoding, "BYTES_PER_SLICE", 20_000)
    monkeypatch.setattr(encoding, "MAX_KNOWN_BYTES", 200_000)
    # Generate random texts from characters and strings that tokenizers special-case.
    alphabet = [*"aZs7  \n\n\t\r.,'-\0\x1f\x7f\x85\xa0\xd7\xe9\u0301Σ\u2003\u3000東"]
    alphabet += [*"É!#ß÷", "\N{SHIP}", "'ll", "the", "<|endoftext|>"]
    rng = random.Random(6)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(20_000)]

    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    empty_texts = pa.record_batch({"doc_id": [1, 2], "text": ["", ""]})
    encoded = encoding.make_document_encoder(spark, file, 9)(
        iter([batch, batch[:0], empty_texts])
    )
    actual = [
        ids for output_batch in encoded for ids in output_batch["ids"].to_pylist()
    ]
    assert actual == [encode(text, file, 9) for text in [*texts, "", ""]]


def test_token_files_store_all_ids_in_document_order(corpus, output_dir):
    spark, data_dir = corpus
    docs = sorted(table(data_dir, "documents"), key=lambda doc: doc["doc_id"])
    encoded = [encode(doc["text"], "word_bpe_49k.json", 1) for doc in docs]
    expected = [
        {
            **doc,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(encode_token_ids(ids)),
        }
        for doc, ids, start in zip(
            docs, encoded, accumulate(map(len, encoded), initial=0)
        )
    ]
    assert_rows_equal(
        token_files.store_token_ids(spark, data_dir, output_dir), expected
    )

    files = sorted(Path(output_dir).glob("token_files/*/tokens/*.orc"))
    assert [
        ids for file in files for ids in orc.read_table(file)["ids"].to_pylist()
    ] == encoded


def test_stripes_are_read_in_parallel_and_pruned_by_bloom_filters(spark, output_dir):
    docs_df = make_df(spark, [(2 * n, prose(n, 12)) for n in range(12_000)])
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    docs_df = session.createDataFrame(docs_df.toArrow())
    token_files.write_token_files(
        docs_df, output_dir, "word_bpe_49k.json", 1, stripe_bytes=1000
    )

    (file,) = Path(output_dir).glob("tokens/*.orc")
    assert orc.ORCFile(file).nstripes > 1 and orc.ORCFile(file).row_index_stride == 1000
    tokens_df = token_files.read_token_files(session, output_dir)
    assert tokens_df.select(F.spark_partition_id()).distinct().count() > 1

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = session.read.orc(str(file)).filter(F.col("doc_id") == doc_id)
        assert len(lookup_df.collect()) == 1 - doc_id % 2
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(7000) <= 1000 and count_scanned_rows(7001) == 0


def test_token_files_preserve_duplicates_and_null_ids(spread_spark, output_dir):
    rows = [(5, "a b"), (5, "a b"), (None, "c"), (-1, None), (9, "")]
    docs_df = with_clashing_columns(make_df(spread_spark, rows))
    token_files.write_token_files(docs_df, output_dir, "word_bpe_49k.json", 1)
    actual = (
        token_files.read_token_files(spread_spark, output_dir)
        .orderBy("start")
        .collect()
    )
    expected = [(None, 0, 2), (-1, 2, 1), (5, 3, 3), (5, 6, 3), (9, 9, 1)]
    assert [row[:3] for row in actual] == expected


def test_documents_are_chunked_remainder_first_and_packed_densely(corpus):
    spark, data_dir = corpus
    expected = []
    for doc in table(data_dir, "documents"):
        ids = encode(doc["text"], "byte_bpe_50k.json", 2)
        for piece, end in enumerate(range(len(ids), 0, -1024)[::-1]):
            start = max(0, end - 1024)
            checksum = zlib.crc32(encode_token_ids(ids[start:end]))
            expected.append((doc["doc_id"], piece, start, end - start, checksum))

    pieces = packing.pack_documents(spark, data_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    lengths = check_sequence_lengths(pieces)
    assert max(lengths) <= 1024 and sum(lengths) >= 0.95 * 1024 * len(lengths)


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    bins, offsets, bin_loads = packing.pack_best_fit([6, 7, 3, 5, 4, 10], 10)
    assert (bins, offsets) == ([0, 1, 1, 3, 0, 5], [0, 0, 7, 0, 6, 0])
    assert list(bin_loads) == [10, 10, 0, 5, 0, 10]


def test_merging_emptiest_bins_per_group_saves_as_many_sequences_as_merging_all():
    def get_bin_loads(lengths: list[int]) -> list[int]:
        return sorted(
            filter(None, packing.pack_best_fit(sorted(lengths, reverse=True), 100)[2])
        )

    def count_saved_bins(bin_loads: list[int]) -> int:
        return len(bin_loads) - len(get_bin_loads(bin_loads))

    rng, fan_in, total_saved = random.Random(8), 4, 0
    for _ in range(2000):
        min_lengths = rng.choices(range(1, 60), k=fan_in)
        groups = [
            get_bin_loads(rng.choices(range(low, low + 40), k=30))
            for low in min_lengths
        ]
        expected = count_saved_bins([load for group in groups for load in group])
        assert (
            count_saved_bins([load for group in groups for load in group[: fan_in + 1]])
            == expected
        )
        total_saved += expected
    assert total_saved > 500


@pytest.mark.parametrize(
    "lengths, most_sequences",
    [([60] * 1000, 1000), (list(range(1, 101)) * 10, 570)],
    ids=["nothing_merges", "mixed"],
)
def test_partial_bins_are_merged_hierarchically(spread_spark, lengths, most_sequences):
    pieces_df = spread_spark.createDataFrame(
        pa.table({"length": lengths, "offset": lengths})
    )
    packed = packing.pack_pieces(pieces_df, 100, group_size=24, fan_in=4).collect()
    sequence_lengths = check_sequence_lengths(packed)
    assert sorted(piece.length for piece in packed) == sorted(lengths)
    assert max(sequence_lengths) <= 100 and len(sequence_lengths) <= most_sequences


def test_hierarchical_packing_is_within_one_percent_of_global_best_fit(spark):
    rng = random.Random(9)
    lengths = [min(int(rng.lognormvariate(5.5, 0.9)) + 1, 1024) for _ in range(3000)]
    free_space = []
    for length in sorted(lengths, reverse=True):
        candidate_bins = [
            index for index, space in enumerate(free_space) if space >= length
        ]
        if candidate_bins:
            free_space[min(candidate_bins, key=free_space.__getitem__)] -= length
        else:
            free_space.append(1024 - length)

    pieces_df = spark.createDataFrame(pa.table({"length": lengths}))
    packed = packing.pack_pieces(pieces_df, group_size=300, fan_in=4).collect()
    assert (
        len(free_space) <= len(check_sequence_lengths(packed)) <= 1.01 * len(free_space)
    )


def test_packing_is_independent_of_partitioning(spark, spread_spark):
    rows = [(n // 2, n % 2, 1 + n * n % 97) for n in range(600)] + [
        (None, 0, 5),
        (7, 0, 3),
    ] * 2

    def run_packing(session, num_partitions):
        pieces_df = session.createDataFrame(rows, "doc_id LONG, piece INT, length LONG")
        options = {"order": ["doc_id", "piece"], "group_size": 200, "fan_in": 4}
        packed_df = packing.pack_pieces(
            pieces_df.repartition(num_partitions), 100, **options
        )
        return Counter(packed_df.collect())

    assert run_packing(spark, 2) == run_packing(spread_spark, 7)


def test_small_partial_bins_from_all_groups_merge_into_one_sequence(spread_spark):
    pieces_df = spread_spark.createDataFrame(pa.table({"length": [1] * 500}))
    packed = packing.pack_pieces(pieces_df, 1024, group_size=20, fan_in=4).collect()
    assert check_sequence_lengths(packed) == [500]


def test_sequences_contain_token_ids_of_every_row(spread_spark):
    rows = [(n, prose(n, n)) for n in range(1, 15)] + [(3, prose(3, 3)), (None, None)]
    docs_df = with_clashing_columns(make_df(spread_spark, rows))

    packed_df = packing.pack_pieces(packing.tokenize_and_chunk(docs_df, 64), 64)
    ids_by_doc = defaultdict(list)
    for sequence in packing.assemble_sequences(packed_df).collect():
        assert len(sequence.ids) == 4 * sum(sequence.piece_lengths) <= 4 * 64
        end_offsets = accumulate(sequence.piece_lengths)
        for doc_id, length, end in zip(
            sequence.doc_ids, sequence.piece_lengths, end_offsets
        ):
            ids_by_doc[doc_id].append(bytes(sequence.ids[4 * (end - length) : 4 * end]))
    for doc_id, text in rows:
        assert ids_by_doc[doc_id].pop() == encode_token_ids(
            encode(text, "byte_bpe_50k.json", 2)
        )
    assert not any(ids_by_doc.values())
