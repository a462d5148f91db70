"""Test phrase counts and scores against brute-force n-gram counting. All texts are synthetic."""

import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import zstandard

from quaytally.llm import collocations
from tests.brute_force import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS, with_clashing_columns


def compute_expected_counts(docs: list[tuple]) -> Counter:
    counts = Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            for size in range(1, 6):
                starts = range(len(words) - size + 1)
                counts.update((lang, *words[start : start + size]) for start in starts)
    return counts


def compute_expected_ranking(
    docs: list[tuple], min_count: int, percent: int, top_k: int
) -> list[dict]:
    counts = compute_expected_counts(docs)
    totals = Counter()
    for (lang, *words), count in counts.items():
        totals[lang] += count * (len(words) == 1)
    candidates = {
        key: a for key, a in counts.items() if len(key) > 2 and a >= min_count
    }
    subsumed = {
        (lang, *words[start:stop])
        for (lang, *words), longer_count in candidates.items()
        for start in range(len(words))
        for stop in range(start + 2, len(words) + (start > 0))
        if 100 * longer_count >= percent * counts[lang, *words[start:stop]]
    }
    rows = []
    for lang, *words in candidates.keys() - subsumed:
        a, n = counts[lang, *words], totals[lang]
        splits = [
            (counts[lang, *words[:k]], counts[lang, *words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            splits, key=lambda split: 1000 * a * n // (split[0] * split[1])
        )
        stats = {
            "a": a,
            "l": left,
            "r": right,
            "n": n,
            "score": 1000 * a * n // (left * right),
        }
        rows.append({"lang": lang, "phrase": " ".join(words), **stats})
    ranks = Counter()
    for row in sorted(
        rows, key=lambda row: (-row["score"], -row["a"], row["phrase"].encode())
    ):
        ranks[row["lang"]] += 1
        row["rank"] = ranks[row["lang"]]
    return [row for row in rows if row["rank"] <= top_k]


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(13)
    terms = [
        *"aAbc\xe9\xc9\uffee\N{SHIP}\0",
        "a\xa0b",
        "new york city hall",
        "of the",
        "x y",
    ]
    separators = [" "] * 12 + ["\t", "  ", *".,;:!?\n\v\f\r", " . ", ""]

    def generate_text(n_terms: int) -> str:
        return "".join(
            rng.choice(terms) + rng.choice(separators) for _ in range(n_terms)
        )

    texts = [generate_text(rng.randrange(40)) for _ in range(900)] + [
        generate_text(30_000),
        "la " * 9000,
        "...",
    ]
    docs = [
        (rng.choice(["en", "en", "de", None, "und", ""]), text)
        for text in texts + EDGE_CASE_TEXTS
    ]
    return docs + docs[:50] + [("rare", "one two"), ("void", None)]


def make_corpus_df(spark, docs: list[tuple]):
    return with_clashing_columns(
        spark.createDataFrame(docs, "lang STRING, text STRING")
    )


def test_ranking_matches_reference_sql(spark, large_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{large_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = (
            connection.sql(collocations.TOP_COLLOCATIONS_SQL).df().to_dict("records")
        )
    assert len(expected) > 500
    assert_rows_equal(collocations.mine_collocations(spark, large_dir), expected)


@pytest.mark.parametrize("percent, places", [(100, 2000), (30, 25)])
def test_ranking_matches_brute_force(spread_spark, percent, places):
    docs = make_edge_case_corpus()
    frequent_df = collocations.count_frequent_phrases(
        make_corpus_df(spread_spark, docs), 5, 6, block_bytes=9000
    )
    ranked_df = collocations.select_top_phrases(
        collocations.score_phrases(frequent_df, percent), places
    )
    assert_rows_equal(ranked_df, compute_expected_ranking(docs, 6, percent, places))


def test_phrases_with_colliding_fingerprints_are_counted_separately(spark):
    # The Thue-Morse word and its complement collide in every polynomial hash modulo 2^64.
    word = "".join("ab"[n.bit_count() % 2] for n in range(4096))
    complement = word.translate(str.maketrans("ab", "ba"))
    docs = (
        [("en", f"{word} x")] * 4
        + [("en", f"{complement} x")] * 3
        + make_edge_case_corpus()[:200]
    )

    # With so few fingerprints per range, many other phrases collide as well.
    frequent_df = collocations.count_frequent_phrases(
        make_corpus_df(spark, docs), 5, 4, range_bits=6
    )
    actual = {
        (row.lang, *row.phrase.split(" ")): row.occurrences
        for row in frequent_df.collect()
    }
    assert actual == {
        key: count for key, count in compute_expected_counts(docs).items() if count >= 4
    }
    assert actual["en", word, "x"] == 4 and ("en", complement, "x") not in actual


@pytest.mark.parametrize("range_bits", [13, 23])
def test_multi_stage_shuffle_preserves_counts(spread_spark, range_bits):
    docs = make_edge_case_corpus()
    frequent_df = collocations.count_frequent_phrases(
        make_corpus_df(spread_spark, docs),
        5,
        6,
        block_bytes=9000,
        range_bits=range_bits,
        max_fan_out=0,
    )
    actual = [
        ((row.lang, *row.phrase.split(" ")), row.occurrences)
        for row in frequent_df.collect()
    ]
    assert sorted(actual) == sorted(
        item for item in compute_expected_counts(docs).items() if item[1] >= 6
    )


@pytest.mark.parametrize("block_bytes, max_words", [(1, 5), (23, 3)])
def test_phrases_are_counted_once_across_block_boundaries(
    spark, block_bytes, max_words
):
    docs = [
        *make_edge_case_corpus()[:8],
        ("en", " a  b\tc   d e f g  . h "),
        ("en", "la " * 30),
    ]
    frequent_df = collocations.count_frequent_phrases(
        make_corpus_df(spark, docs), max_words, 1, block_bytes=block_bytes
    )
    actual = [
        ((row.lang, *row.phrase.split(" ")), row.occurrences)
        for row in frequent_df.collect()
    ]
    counts = compute_expected_counts(docs)
    assert sorted(actual) == sorted(
        item for item in counts.items() if len(item[0]) <= max_words + 1
    )
    for lang, n in frequent_df.select("lang", "lang_words").distinct().collect():
        assert n == sum(count for key, count in counts.items() if key[:-1] == (lang,))


def test_long_text_without_punctuation_is_split_into_bounded_blocks():
    batch = pa.record_batch({"lang": ["en"], "text": [b"word " * 100_000]})
    blocks = pa.Table.from_batches(
        collocations._split_into_blocks(10_000, 5, [batch])
    ).to_pylist()
    assert sum(block["n_words"] for block in blocks) == 100_000
    assert (
        max(len(zstandard.decompress(block["text"])) for block in blocks)
        <= 10_000 + 5 * 5
    )


def test_multi_stage_shuffle_handles_corpus_without_frequent_phrases(spark):
    docs_df = make_corpus_df(spark, [("en", "one two"), (None, None)])
    assert collocations.count_frequent_phrases(docs_df, max_fan_out=0).isEmpty()


@pytest.mark.parametrize("numbers", [[], [0, 1, 2**32 - 1], [3, 2**32, 2**40 + 5]])
def test_pack_round_trips_integers_of_any_width(numbers):
    packed = collocations._pack(np.array(numbers, np.int64))
    assert collocations._unpack(packed).tolist() == numbers


def test_scores_are_exact_beyond_64_bits(spark):
    a = 3 * 10**12 + 1
    left = 7 * 10**12 + 3
    right = 9 * 10**12 + 7
    n = 10**14 + 9
    rows = [
        ("en", phrase, count, n)
        for phrase, count in [("p q", a), ("p", left), ("q", right)]
    ]
    frequent_df = spark.createDataFrame(
        rows, ["lang", "phrase", "occurrences", "lang_words"]
    )
    assert collocations.score_phrases(frequent_df).first().score == 1000 * a * n // (
        left * right
    )
