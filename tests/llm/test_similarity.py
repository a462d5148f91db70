"""Test near-duplicate grouping and top-k search against brute-force implementations."""

import math
import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from quaytally.folders import ensure_checkpoint_dir
from quaytally.llm import near_duplicates, search
from tests.brute_force import assert_rows_equal, find_connected_components, table
from tests.llm import made_up
from tests.llm.made_up import (
    make_df,
    prose,
    with_clashing_columns,
    split_words,
    write_tables,
)


def compute_simhash(text: str | None) -> int:
    words = split_words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_near_duplicate_pairs(
    fingerprints, max_distance: int = 4
) -> list[tuple[int, int]]:
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_groups_match_brute_force(spread_spark, sample_dir, tmp_path, tables):
    variants = [
        (5000 + n, mutate_text(prose(9, 400), n, n % 5), None) for n in range(80)
    ]
    edge_case_dir = write_tables(
        tmp_path, documents=made_up.make_edge_case_documents() + variants
    )
    data_dir = sample_dir if tables == "sample" else edge_case_dir
    hashes = {
        row["doc_id"]: compute_simhash(row["text"])
        for row in table(data_dir, "documents")
    }
    components = find_connected_components(
        hashes.values(), find_near_duplicate_pairs(hashes.values())
    )
    assert any(len(group) > 1 for group in components.values())
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{simhash:016x}",
            "component_id": min(
                other for other in hashes if hashes[other] in components[simhash]
            ),
        }
        for doc_id, simhash in hashes.items()
    ]
    assert_rows_equal(
        near_duplicates.group_near_duplicates(spread_spark, data_dir), expected
    )


def test_fingerprints_at_hamming_distance_four_share_a_bucket_key():
    flip_masks = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], 4)), np.uint64
    )
    originals = np.random.default_rng(2).integers(0, 2**64, len(flip_masks), np.uint64)
    corrections = near_duplicates._golay_corrections()

    def iter_keys_by_table(fingerprints):
        batch = pa.record_batch({"node": fingerprints.view(np.int64)})
        for keyed_batch in near_duplicates._generate_bucket_keys([batch], corrections):
            nodes = keyed_batch["node"].to_numpy()
            row_index = np.cumsum(np.diff(nodes, prepend=nodes[0]) != 0)
            yield row_index << 40 | keyed_batch["key"].to_numpy()

    has_shared_key = np.zeros(len(flip_masks), bool)
    for before, after in zip(
        iter_keys_by_table(originals), iter_keys_by_table(originals ^ flip_masks)
    ):
        has_shared_key[np.intersect1d(before, after, assume_unique=True) >> 40] = True
    assert has_shared_key.all()


@pytest.mark.parametrize("distance, bucket_size", [(4, 100), (2, 1024), (1, 64)])
def test_skewed_buckets_and_long_chains_keep_all_links(
    spread_spark, distance, bucket_size
):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = [
        centre ^ sum(1 << b for b in rng.sample(range(19, 64), n % 8))
        for n in range(1200)
    ]
    for _ in range(300):
        chain.append(
            chain[-1] ^ sum(1 << b for b in rng.sample(range(64), rng.randint(2, 5)))
        )
    nodes = np.array(sorted({*cluster, *chain}), np.uint64).view(np.int64).tolist()

    ensure_checkpoint_dir(spread_spark)
    nodes_df = spread_spark.createDataFrame(pa.table({"node": nodes}))
    labels = near_duplicates.find_near_duplicate_components(
        nodes_df, distance, bucket_size
    ).collect()
    expected = find_connected_components(
        nodes, find_near_duplicate_pairs(nodes, distance)
    )
    assert find_connected_components(nodes, labels) == expected
    assert sorted(row.node for row in labels) == sorted(
        n for n in nodes if len(expected[n]) > 1
    )
    sizes = Counter(row.component for row in labels)
    assert all(sizes[row.component] == len(expected[row.node]) for row in labels)


def test_outliers_are_compared_with_every_chunk_of_their_bucket(spread_spark):
    rng = random.Random(4)
    main, singletons = (
        [rng.getrandbits(63) for _ in range(size)] for size in (200, 30)
    )
    # The first outliers each match exactly one other row; the last ones exceed the limit by one bit.
    outliers = [node ^ 0b1111 for node in main[:30] + singletons] + singletons
    outliers += [node ^ 0b11111 for node in main[30:40]]
    rows = [(7, node, main[0]) for node in main] + [
        (7, node, node) for node in outliers
    ]
    rows += [(8, main[50] ^ 1, main[50] ^ 1)]
    members = spread_spark.createDataFrame(
        rows, "key BIGINT, node BIGINT, component BIGINT"
    )

    ensure_checkpoint_dir(spread_spark)
    links = near_duplicates.find_cross_component_links(
        members, 4, chunk_size=10
    ).collect()
    expected = [(main[0], node ^ 0b1111) for node in main[:30]]
    expected += [(node, node ^ 0b1111) for node in singletons]
    labels = {component for _, _, component in rows}
    assert find_connected_components(labels, links) == find_connected_components(
        labels, expected
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spread_spark):
    rows = [(2, prose(1)), (2, prose(1)), (3, prose(1).upper()), (None, prose(1))]
    rows += [(2, prose(2)), (None, prose(3)), (None, prose(4)), (9, None), (8, "")]
    docs = with_clashing_columns(make_df(spread_spark, rows))

    assert near_duplicates.find_near_duplicate_groups(docs).count() == len(rows)
    deduped_df = near_duplicates.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        rows[i] for i in (0, 4, 5, 6, 8)
    )


def compute_expected_top_k(rows: list[dict], k: int) -> list[dict]:
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]]
        for row in rows
        if row["vec_id"] is not None
        and row["embedding"] is not None
        and all(x is not None and math.isfinite(x) for x in row["embedding"])
    }
    expected = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 50 == 0):
        other_ids = set(vectors) - {query_id}
        scores = {
            n: sum(a * b for a, b in zip(vectors[query_id], vectors[n]))
            for n in other_ids
        }
        for rank, vec_id in enumerate(
            sorted(other_ids, key=lambda n: (-scores[n], n))[:k], 1
        ):
            expected.append(
                dict(query_id=query_id, rank=rank, vec_id=vec_id, score=scores[vec_id])
            )
    return expected


def make_edge_case_embeddings() -> list[tuple]:
    rng = np.random.default_rng(4)
    random_walks = rng.normal(size=(500, 19)).cumsum(axis=1) * rng.random((500, 1))
    vectors = [
        *random_walks.tolist(),
        *[[0.25] * 19] * 300,
        *rng.integers(-1, 2, (200, 3)).tolist(),
    ]
    vectors += [
        None,
        [],
        [0.0],
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [1e5] * 19,
        [-0.001],
    ] * 3
    rows = [(10 * n - 500, vector) for n, vector in enumerate(vectors)]
    return [*rows, rows[0], rows[1], (None, [9.0] * 19)]


@pytest.mark.parametrize("tables", ["sample", "awkward", "few"])
def test_search_matches_brute_force(spark, sample_dir, tmp_path, tables):
    rows = make_edge_case_embeddings()[: 3 if tables == "few" else None]
    data_dir = (
        sample_dir if tables == "sample" else write_tables(tmp_path, embeddings=rows)
    )
    expected = compute_expected_top_k(table(data_dir, "embeddings"), k=5)
    assert_rows_equal(search.search_embeddings(spark, data_dir), expected)


def test_search_matches_reference_sql(spark, large_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{large_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(search.BEST_MATCHES_SQL).fetchall()
    assert sorted(search.search_embeddings(spark, large_dir).collect()) == sorted(
        expected
    )


def test_search_across_many_blocks_matches_brute_force(spread_spark):
    embeddings = with_clashing_columns(
        make_df(spread_spark, make_edge_case_embeddings(), "embeddings")
    )
    vectors = with_clashing_columns(search.quantize(embeddings))
    queries = vectors.filter(vectors.vec_id % 50 == 0)
    options = {"segment_lengths": [9, 3], "block_bytes": 9000}
    result = search.top_inner_products(queries, vectors, 7, **options)
    rows = made_up.to_arrow_table("embeddings", make_edge_case_embeddings()).to_pylist()
    assert_rows_equal(result, compute_expected_top_k(rows, k=7))


def test_search_prunes_most_pairs_of_clustered_vectors(spark):
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(40, 64)).cumsum(axis=1) * rng.random((40, 1)) / 8
    vectors = centres[rng.integers(40, size=6000)] + rng.normal(size=(6000, 64)) / 50
    rows = list(enumerate(vectors.tolist()))
    candidates = search.quantize(make_df(spark, rows, "embeddings"))
    counters = [spark.sparkContext.accumulator(0) for _ in range(4)]

    queries = candidates.filter(candidates.vec_id % 50 == 0)
    result = search.top_inner_products(
        queries, candidates, 5, block_bytes=10**5, counters=counters
    )
    assert_rows_equal(
        result,
        compute_expected_top_k(
            made_up.to_arrow_table("embeddings", rows).to_pylist(), k=5
        ),
    )
    ratios = [counter.value / (120 * 5999) for counter in counters]
    assert (
        ratios == sorted(ratios, reverse=True)
        and ratios[0] < 0.5
        and 0 < ratios[-1] < 0.03
    )


def test_search_raises_on_possible_score_overflow(spark):
    vectors = spark.createDataFrame(
        [(n, [2**32, 1]) for n in range(9)], ["vec_id", "vector"]
    )
    with pytest.raises(Exception, match="may not fit 64 bits"):
        search.top_inner_products(vectors, vectors, 2).collect()


def test_finer_segments_give_tighter_lower_bounds_on_distance():
    left, right = np.random.default_rng(5).integers(-99, 99, (2, 1000, 32))
    bounds = [
        np.square(
            search.compute_segment_statistics(left, n)
            - search.compute_segment_statistics(right, n)
        ).sum(1)
        for n in (16, 4, 2)
    ]
    assert (np.diff([*bounds, np.square(left - right).sum(1)], axis=0) > -1e-6).all()
