"""Test MinHash groups against brute-force pairwise Jaccard similarity. All texts are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from quaytally.llm import linking, minhash
from tests.brute_force import assert_rows_equal, find_connected_components, table
from tests.llm.made_up import (
    make_df,
    prose,
    with_clashing_columns,
    split_words,
    write_tables,
)


def get_shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, len(words) > 0))}


def compute_expected_groups(
    docs: list[tuple], threshold_percent: int = 85
) -> list[dict]:
    shingle_sets = [get_shingles(doc[1]) for doc in docs]
    inverted_index = defaultdict(list)
    edges = []
    for i, shingles in enumerate(shingle_sets):
        for j, overlap in Counter(
            idx for shingle in shingles for idx in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_percent * (
                len(shingles) + len(shingle_sets[j]) - overlap
            ):
                edges.append((i, j))
        for shingle in shingles:
            inverted_index[shingle].append(i)
    components = find_connected_components(range(len(docs)), edges)
    rows = []
    for i, doc in enumerate(docs):
        min_id = min(
            (docs[j][0] for j in components[i] if docs[j][0] is not None), default=None
        )
        fields = {
            "n_shingles": len(shingle_sets[i]),
            "component_id": min_id,
            "kept": doc[0] == min_id,
        }
        rows.append({"doc_id": doc[0], **fields})
    return rows


def mutate_text(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"changed{seed}"
    return " ".join(words)


def test_groups_match_brute_force(corpus):
    spark, data_dir = corpus
    docs = [(doc["doc_id"], doc["text"]) for doc in table(data_dir, "documents")]
    assert_rows_equal(
        minhash.group_similar_documents(spark, data_dir), compute_expected_groups(docs)
    )


def test_similarity_threshold_is_inclusive(spread_spark, tmp_path):
    def make_text(pair_id: int, n_shingles: int) -> str:
        return " ".join(f"w{pair_id}.{i}" for i in range(n_shingles + 4))

    docs = [(2 * n, make_text(n, 100)) for n in range(200)]
    docs += [(2 * n + 1, make_text(n, 85 - n % 2).upper()) for n in range(200)]
    expected = compute_expected_groups(docs)
    assert sum(row["kept"] for row in expected) == 300
    data_dir = write_tables(tmp_path, documents=docs)
    assert_rows_equal(minhash.group_similar_documents(spread_spark, data_dir), expected)


def test_cluster_spanning_many_tiles_keeps_all_links(spread_spark):
    base, chain = prose(1, 150), prose(2, 700).split()
    texts = [mutate_text(base, 1 + n % 4, n) for n in range(240)]
    # Add outlier pairs linked only to each other, and a chain whose ends share no shingles.
    texts += [
        mutate_text(base, 4, n // 2) + " end" * (n % 2) for n in range(2000, 2040)
    ]
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 600, 6)]
    docs = list(zip(random.Random(3).sample(range(10_000), len(texts)), texts))
    expected = compute_expected_groups(docs)
    assert 50 < sum(row["kept"] for row in expected) < 200

    groups = minhash.find_similarity_groups(make_df(spread_spark, docs), tile_size=16)
    assert_rows_equal(groups.select("doc_id", "n_shingles", "component_id"), expected)


def fill_template(page_id: int, n_unique_words: int) -> str:
    unique_words = (f"page{page_id}.{i}" for i in range(n_unique_words))
    return " ".join([*(f"template{i}" for i in range(204)), *unique_words])


def test_rare_shingles_split_template_pages_but_not_similar_texts(spread_spark):
    pages = [fill_template(page_id, 20 + page_id % 60) for page_id in range(120)]
    near_duplicates = [f"{page} more" for page in pages[:30]]
    # Both pairs are exactly at the threshold: one is nested, the other has texts of equal length.
    words = [[f"w{pair_id}.{i}" for i in range(104)] for pair_id in range(2)]
    nested = [words[0], words[0][:89]]
    shifted = [words[1][:41], words[1][3:44]]
    texts = [*pages, *near_duplicates, *map(" ".join, nested + shifted), None, ""]
    docs = list(enumerate(texts))

    nodes_df = spread_spark.createDataFrame(docs, "node BIGINT, text STRING")
    partitions = dict(minhash.parts_by_rare_shingles(nodes_df, 5, 85).collect())
    groups = {
        row["doc_id"]: row["component_id"] for row in compute_expected_groups(docs)
    }
    sizes = Counter(groups.values())
    assert Counter(sizes.values())[2] == 32
    assert partitions == {
        node: min_id for node, min_id in groups.items() if sizes[min_id] > 1
    }


def test_splitting_template_pages_keeps_all_links(spread_spark, monkeypatch):
    pages = [fill_template(page_id, 20 + page_id % 40) for page_id in range(150)]
    texts = [*pages, *(f"{page} more" for page in pages[::5])]
    docs = list(enumerate(texts))
    calls = []
    original_fn = minhash.parts_by_rare_shingles

    def spy(*args):
        calls.append(args)
        return original_fn(*args)

    monkeypatch.setattr(minhash, "parts_by_rare_shingles", spy)
    monkeypatch.setattr(linking, "MAX_STRAY_CHUNKS", 1)
    groups = minhash.find_similarity_groups(make_df(spread_spark, docs), tile_size=8)
    assert_rows_equal(
        groups.select("doc_id", "n_shingles", "component_id"),
        compute_expected_groups(docs),
    )
    # One call splits the oversized buckets and the other splits the oversized clusters.
    assert len(calls) == 2


def test_handles_duplicates_null_ids_and_extra_columns(spread_spark):
    docs = [(5, prose(1))] * 2 + [
        (None, prose(1) + " more"),
        (None, prose(2)),
        (5, prose(3)),
    ]
    docs += [
        (7, prose(3).upper()),
        (8, None),
        (9, ""),
        (9, ""),
        (10, "A b"),
        (11, "a\tB"),
    ]
    docs_df = with_clashing_columns(make_df(spread_spark, docs))
    groups = minhash.find_similarity_groups(docs_df).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_rows_equal(groups, compute_expected_groups(docs))

    deduped_df = minhash.drop_similar_documents(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        5: 2,
        None: 1,
        8: 1,
        9: 1,
        10: 1,
    }


@pytest.mark.parametrize("percent", [10, 50, 80, 85, 100])
def test_lsh_params_respect_false_negative_bound(percent):
    band_size, min_agreement = minhash.choose_lsh_params(percent)
    miss_probability = (1 - (percent / 100) ** band_size) ** (
        minhash.HASH_FUNCTIONS // band_size
    )
    assert (
        miss_probability <= minhash.MISS_CHANCE and 0 < min_agreement <= 2.56 * percent
    )


def test_large_star_small_star_finds_components_of_chains_and_hubs(spread_spark):
    rng = random.Random(4)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(400, 500)),
        (7, 7),
        (2000, 2000),
    ]
    edges += [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(220)]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )

    actual = linking.compute_star_components(
        spread_spark.createDataFrame(edges, ["node", "neighbour"])
    )
    expected = {
        (node, min(group)) for node, group in components.items() if node != min(group)
    }
    assert sorted(actual.collect()) == sorted(expected)
