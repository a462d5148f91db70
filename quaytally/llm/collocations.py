"""Find frequent phrases and rank them as collocations by association strength.

Nearly all n-grams in a corpus are rare, so they are counted as Rabin-Karp fingerprints, and only
the frequent ones are resolved to text.

1. Each language's texts are concatenated into blocks of a few megabytes and checkpointed. A long
   text spans multiple blocks, even if it has no punctuation.
2. Polynomial prefix hashes over a block's bytes give each n-gram's fingerprint in one subtraction.
3. A shuffle sums the counts per fingerprint. Each partial count points to its source block, and
   fingerprints that reach the threshold are routed back to those blocks.
4. Each block extracts the matching n-grams, which are then counted by their exact text. A hash
   collision can only inflate a fingerprint's count, so the result is exact.

Fingerprints are shuffled as packed sorted runs, one row per block and fingerprint range. Even the
most frequent phrase takes just one entry per block, and nothing is broadcast or collected.

The numbers of blocks and ranges both grow with the corpus, so a run would eventually hold a single
fingerprint. Well before that, the job switches to a two-stage shuffle. Each block writes one run
per sector of about sqrt(ranges) ranges, and an intermediate stage merges the runs of a bundle of
blocks and splits them by range. Frequent fingerprints are then routed back from range to bundle,
and from bundle to block.
"""

import math
import re
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quaytally.folders import ensure_checkpoint_dir, materialize
from quaytally.operators.hot_keys import with_prefix_sums

# Segment delimiters, which phrases never span. Spaces and tabs only separate words.
PIECE_ENDS = ".,;:!?\n\v\f\r"
UNKNOWN_LANGUAGE = "und"
# Odd base of the polynomial hash modulo 2^64, also used as the multiplier in the final mixing step.
BASE = 0x9E3779B97F4A7C15

BLOCK_BYTES = 4 * 2**20
# A range spans 2^RANGE_BITS fingerprints, at least four times the number of n-grams it receives.
RANGE_BITS = 23
# Up to this many ranges (about 40 GB of text), runs are shuffled directly to their ranges.
MAX_FAN_OUT = 2**14

BLOCKS = "lang STRING, n_words BIGINT, text BINARY"
RUNS = "range BIGINT, block BIGINT, fingerprints BINARY, counts BINARY"
POINTERS = "block BIGINT, range BIGINT, fingerprints BINARY"
SPELLED_RUNS = "range BIGINT, block BIGINT, lang STRING, phrases BINARY, counts BINARY"
PHRASES = "lang STRING, phrase BINARY, occurrences BIGINT"
_SPACE, _BREAK = b" \n"
_NORMAL_FORM = bytes.maketrans(
    f"{ascii_uppercase}\t{PIECE_ENDS}".encode(),
    f"{ascii_lowercase} ".encode() + b"\n" * len(PIECE_ENDS),
)

# DuckDB SQL equivalent of `mine_collocations` with default arguments.
TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(unnest(regexp_split_to_array(text, '[.,;:!?\x0A-\x0D]')),
        '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, translate(coalesce(text, ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents
    )
),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
frequent AS (
    SELECT lang, words[start:start + size - 1] AS words, count(*) AS f
    FROM (SELECT *, unnest(range(1, len(words) + 1)) AS start FROM pieces), range(1, 6) sizes(size)
    WHERE start + size - 1 <= len(words)
    GROUP BY ALL HAVING count(*) >= 100
),
inside AS (
    SELECT lang, words[start:stop] AS words, max(f) AS f
    FROM frequent, range(1, 6) starts(start), range(1, 6) stops(stop)
    WHERE start < stop AND stop <= len(words) AND stop - start + 1 < len(words)
    GROUP BY ALL
),
cuts AS (
    SELECT whole.lang, array_to_string(whole.words, ' ') AS phrase, whole.f AS a, head.f AS l,
        tail.f AS r, n, (1000::HUGEINT * whole.f * n // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM frequent) whole
    JOIN frequent head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN frequent tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    JOIN totals ON totals.lang = whole.lang
    ANTI JOIN inside
        ON inside.lang = whole.lang AND inside.words = whole.words AND inside.f >= whole.f
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM cuts
QUALIFY rank <= 2000
"""


def mine_collocations(
    spark: SparkSession,
    data_dir: str,
    *,
    max_words: int = 5,
    min_count: int = 100,
    covered_percent: int = 100,
    places: int = 2000,
) -> DataFrame:
    """Rank each language's frequent phrases by their ratio of observed to expected frequency."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    scored_df = score_phrases(
        count_frequent_phrases(docs_df, max_words, min_count), covered_percent
    )
    return select_top_phrases(scored_df, places)


def count_frequent_phrases(
    docs_df: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    *,
    block_bytes: int = BLOCK_BYTES,
    range_bits: int = RANGE_BITS,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Count the phrases of 1 to `max_words` words that occur at least `min_count` times.

    Takes `docs_df` (lang, text) and returns (lang, phrase, occurrences, lang_words), where
    `lang_words` is the language's total word count. Only A to Z are lowercased, phrases never span
    one of the `PIECE_ENDS`, and overlapping occurrences are counted.

    A null language becomes `und`, a null text is treated as empty, and duplicate rows are counted
    separately. Texts are never truncated. Extra columns are ignored, and empty input returns no
    rows. `block_bytes`, `range_bits` and `max_fan_out` only affect how the work is partitioned.
    """
    spark = docs_df.sparkSession
    ensure_checkpoint_dir(spark)
    # Checkpoint to keep the generated block ids stable.
    blocks_df = (
        docs_df.select(
            F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE)).alias(
                "lang"
            ),
            F.coalesce("text", F.lit("")).cast("binary").alias("text"),
        )
        .mapInArrow(partial(_split_into_blocks, block_bytes, max_words), BLOCKS)
        .withColumn("block", F.monotonically_increasing_id())
        .checkpoint()
    )
    totals_df = materialize(
        blocks_df.groupBy("lang").agg(F.sum("n_words").alias("lang_words"))
    )
    max_ngrams = max_words * totals_df.agg(F.zeroifnull(F.sum("lang_words"))).first()[0]
    n_ranges = max(
        math.ceil(4 * max_ngrams / 2**range_bits), spark.sparkContext.defaultParallelism
    )
    # There are 2^sector_bits ranges per sector and as many bundles, so each (sector, bundle) group
    # receives as many n-grams as a range does. In a single-stage shuffle, a sector is one range and
    # all blocks form one bundle.
    sector_bits = n_ranges.bit_length() // 2 if n_ranges > max_fan_out else 0
    n_sectors = math.ceil(n_ranges / 2**sector_bits)
    new_fingerprinter = partial(
        _Fingerprinter, max_words, n_sectors, range_bits + sector_bits
    )

    def group_by_bundle(runs_df: DataFrame) -> GroupedData:
        bundle = F.pmod(F.xxhash64("block"), F.lit(2**sector_bits))
        return _repartition_and_group(
            runs_df.withColumn("bundle", bundle), "range", "bundle"
        )

    def filter_frequent(runs_df: DataFrame) -> DataFrame:
        return _repartition_and_group(runs_df, "range").applyInArrow(
            lambda runs: _filter_frequent_fingerprints(runs, range_bits, min_count),
            POINTERS,
        )

    def resolve_phrases(pointers_df: DataFrame) -> DataFrame:
        cogrouped = _repartition_and_group(blocks_df, "block").cogroup(
            _repartition_and_group(pointers_df, "block")
        )
        return cogrouped.applyInArrow(
            lambda block, pointers: _count_block_phrases(
                new_fingerprinter(), block, pointers
            ),
            SPELLED_RUNS,
        )

    runs_df = blocks_df.mapInArrow(
        partial(_count_fingerprints, new_fingerprinter), RUNS
    )
    if sector_bits:
        merged_df = group_by_bundle(runs_df).applyInArrow(
            lambda runs: _merge_bundle_counts(runs, range_bits, sector_bits), RUNS
        )
        bundle_pointers_df = filter_frequent(merged_df).withColumn(
            "sector", F.shiftright("range", sector_bits)
        )
        cogrouped = group_by_bundle(runs_df).cogroup(
            _repartition_and_group(bundle_pointers_df, "sector", "block")
        )
        block_pointers_df = cogrouped.applyInArrow(
            lambda runs, frequent: _propagate_frequent_to_blocks(
                runs, frequent, range_bits, sector_bits
            ),
            POINTERS,
        )
        phrases_df = (
            group_by_bundle(resolve_phrases(block_pointers_df))
            .applyInArrow(
                lambda runs: _aggregate_phrase_counts(runs, min_count=1), PHRASES
            )
            .groupBy("lang", "phrase")
            .agg(F.sum("occurrences").alias("occurrences"))
            .filter(F.col("occurrences") >= min_count)
        )
    else:
        phrases_df = _repartition_and_group(
            resolve_phrases(filter_frequent(runs_df)), "range"
        ).applyInArrow(lambda runs: _aggregate_phrase_counts(runs, min_count), PHRASES)
    return (
        materialize(phrases_df)
        .join(totals_df, "lang")
        .select("lang", F.col("phrase").cast("string"), "occurrences", "lang_words")
    )


def score_phrases(frequent_df: DataFrame, covered_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase from `count_frequent_phrases` by its lowest-scoring split.

    A phrase that occurs `a` times among `n` words, and whose two parts occur `l` and `r` times,
    scores floor(1000 a n / (l r)), with no rounding error or overflow. Ties go to the first split.
    A phrase is dropped if a longer frequent phrase contains it and has at least `covered_percent`
    of its occurrences. Returns (lang, phrase, a, l, r, n, score).
    """
    phrase = F.col("phrase")
    k = F.col("k")
    n_words = F.size(F.split("phrase", " "))

    def take_words(count: Column) -> Column:
        return F.call_function("substring_index", phrase, F.lit(" "), count)

    def select_counts(phrase_alias: str, count_alias: str) -> DataFrame:
        return frequent_df.select(
            "lang", phrase.alias(phrase_alias), F.col("occurrences").alias(count_alias)
        )

    # Checking one-word extensions is enough: a longer phrase is never more frequent than its parts.
    covered_df = (
        frequent_df.filter(n_words > 2)
        .withColumn(
            "inner",
            F.explode(F.array(take_words(n_words - 1), take_words(1 - n_words))),
        )
        .groupBy("lang", F.col("inner").alias("phrase"))
        .agg(F.max("occurrences").alias("longer"))
    )
    decimals = {name: F.col(name).cast("decimal(19, 0)") for name in "alrn"}
    score = F.call_function(
        "div", 1000 * decimals["a"] * decimals["n"], decimals["l"] * decimals["r"]
    )
    return (
        frequent_df.filter(n_words > 1)
        .withColumnsRenamed({"occurrences": "a", "lang_words": "n"})
        .join(covered_df, ["lang", "phrase"], "left")
        .filter(
            F.isnull("longer") | (100 * F.col("longer") < covered_percent * F.col("a"))
        )
        .withColumn("k", F.explode(F.sequence(F.lit(1), n_words - 1)))
        .withColumns({"head": take_words(k), "tail": take_words(k - n_words)})
        .join(select_counts("head", "l"), ["lang", "head"])
        .join(select_counts("tail", "r"), ["lang", "tail"])
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    )


def select_top_phrases(scored_df: DataFrame, places: int) -> DataFrame:
    """Return the top `places` phrases per language by score, then occurrences, then byte order."""
    sort_keys = {"low_score": -F.col("score"), "low_count": -F.col("a")}
    keyed_df = materialize(scored_df).withColumns(sort_keys)
    ranked_df = with_prefix_sums(
        keyed_df, [*sort_keys, "phrase"], {"rank": F.lit(1)}, ["lang"]
    )
    return ranked_df.filter(F.col("rank") < places).select(
        "lang", (F.col("rank") + 1).alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


class _Fingerprinter:
    """Hashes a block's n-grams into `n_ranges` ranges of 2^`range_bits` fingerprints each."""

    def __init__(self, max_words: int, n_ranges: int, range_bits: int):
        self.max_words = max_words
        self.ranges = n_ranges
        self.range_bits = range_bits
        self.powers = self.inverse_powers = np.empty(0, np.uint64)

    def ngrams(
        self, lang: str, text: np.ndarray, n_words: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (first word indices, fingerprints) for each n-gram length.

        Only n-grams that start within the first `n_words` words are included.
        """
        if len(self.powers) <= len(text):
            self.powers, self.inverse_powers = (
                np.cumprod(np.full(len(text) * 9 // 8 + 1, base, np.uint64))
                for base in (BASE, pow(BASE, -1, 2**64))
            )
        ends = np.flatnonzero((text == _SPACE) | (text == _BREAK))
        starts = np.append(0, ends[:-1] + 1)
        has_next_word = text[ends] == _SPACE
        prefix_hashes = np.zeros(len(text) + 1, np.uint64)
        np.multiply(text, self.powers[: len(text)], out=prefix_hashes[1:])
        np.cumsum(prefix_hashes, out=prefix_hashes)
        start_hashes = prefix_hashes[starts]
        end_hashes = prefix_hashes[ends]
        inverses = self.inverse_powers[starts]

        first_words = np.arange(n_words)
        salt = np.uint64(xxh3_64_intdigest(lang.encode()))
        for extra_words in range(self.max_words):
            hashes = (
                end_hashes[first_words + extra_words] - start_hashes[first_words]
            ) * inverses[first_words] + salt
            hashes = (hashes ^ hashes >> 32) * np.uint64(BASE) >> 1
            yield first_words, hashes.view(np.int64) // (
                (2**63 >> self.range_bits) // self.ranges + 1
            )
            first_words = first_words[has_next_word[first_words + extra_words]]


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    # Set the partition count explicitly, or AQE would size partitions by their compressed bytes.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, *keys).groupBy(*keys)


def _split_by_range(
    fingerprints: np.ndarray, range_bits: int
) -> Iterator[tuple[int, slice]]:
    """Split sorted fingerprints by range, yielding (range id, slice) pairs."""
    range_ids = fingerprints >> range_bits
    boundaries = np.flatnonzero(np.diff(range_ids, prepend=-1, append=-1)).tolist()
    return (
        (int(range_ids[start]), slice(start, stop))
        for start, stop in pairwise(boundaries)
    )


def _split_into_blocks(
    block_bytes: int, max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate each language's texts and split them into blocks at word boundaries.

    An n-gram belongs to the block containing its first word. A block that ends mid-segment therefore
    also includes the overlap words its last n-grams need, but excludes them from its `n_words`.
    """
    boundary_pattern = re.compile(
        rb"[^ \n]*(?P<reached>(?: ++[^ \n]+){0,%d})" % (max_words - 1)
    )
    for batch in batches:
        rows = pa.table({"lang": batch["lang"], "row": np.arange(batch.num_rows)})
        for lang, row_indices in zip(
            *rows.group_by("lang").aggregate([("row", "list")]).columns
        ):
            texts = batch["text"].take(row_indices.values).to_pylist()
            joined = b"\n".join([*texts, b""]).translate(_NORMAL_FORM)
            start = 0
            target_size = len(joined) // math.ceil(len(joined) / block_bytes)
            while start < len(joined):
                boundary = boundary_pattern.match(joined, start + target_size)
                raw_block = bytearray(joined[start : boundary.end()] + b"\n")
                total_words, text = _normalize_separators(
                    np.frombuffer(raw_block, np.uint8)
                )
                if n_words := total_words - len(boundary["reached"].split()):
                    compressed = zstandard.compress(text.tobytes(), 1)
                    yield pa.record_batch(
                        {"lang": [lang], "n_words": [n_words], "text": [compressed]}
                    )
                start = boundary.start("reached")


def _normalize_separators(text: np.ndarray) -> tuple[int, np.ndarray]:
    """Collapse the separators after each word to a newline if its segment ends, else to a space."""
    keep_mask = (text != _SPACE) & (text != _BREAK)
    ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
    if len(ends):
        text[ends] = np.where(
            np.logical_or.reduceat(text == _BREAK, ends), _BREAK, _SPACE
        )
        keep_mask[ends] = True
    return len(ends), text[keep_mask]


def _count_fingerprints(
    new_fingerprinter: partial, blocks: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fingerprinter = new_fingerprinter()
    for batch in blocks:
        for block in batch.to_pylist():
            text = np.frombuffer(zstandard.decompress(block["text"]), np.uint8)
            ngrams = fingerprinter.ngrams(block["lang"], text, block["n_words"])
            hashes_by_length = [hashes for _, hashes in ngrams]
            fingerprints, counts = np.unique(
                np.concatenate(hashes_by_length), return_counts=True
            )
            yield _pack_runs(
                block["block"], fingerprints, counts, fingerprinter.range_bits
            )


def _pack_runs(
    block: int, fingerprints: np.ndarray, counts: np.ndarray, range_bits: int
) -> pa.RecordBatch:
    """Pack sorted fingerprints and their counts into one row per range."""
    low_bits = fingerprints & (2**range_bits - 1)
    runs = dict(_split_by_range(fingerprints, range_bits))
    return pa.record_batch(
        {
            "range": list(runs),
            "block": [block] * len(runs),
            "fingerprints": [_pack_sorted(low_bits[run]) for run in runs.values()],
            "counts": [_pack(counts[run]) for run in runs.values()],
        }
    )


def _merge_bundle_counts(runs: pa.Table, range_bits: int, sector_bits: int) -> pa.Table:
    """Sum a bundle's counts in one sector and split them into per-range runs keyed by bundle id."""
    all_fingerprints = _unpack_full_fingerprints(runs, range_bits + sector_bits)
    fingerprints, inverse_indices = np.unique(all_fingerprints, return_inverse=True)
    counts = np.zeros(len(fingerprints), np.int64)
    np.add.at(
        counts,
        inverse_indices,
        np.concatenate([*map(_unpack, runs["counts"].to_pylist())]),
    )
    return pa.table(
        _pack_runs(runs["bundle"][0].as_py(), fingerprints, counts, range_bits)
    )


def _filter_frequent_fingerprints(
    runs: pa.Table, range_bits: int, min_count: int
) -> pa.Table:
    """Sum one range's counts and keep each block's fingerprints whose total reaches `min_count`."""
    unpacked_runs = [
        _unpack(packed).cumsum() for packed in runs["fingerprints"].to_pylist()
    ]
    totals = np.zeros(2**range_bits, np.uint32)
    for fingerprints, counts in zip(unpacked_runs, runs["counts"].to_pylist()):
        totals[fingerprints] = np.minimum(
            totals[fingerprints] + _unpack(counts), min_count
        )
    return _build_pointers(
        runs, [run[totals[run] >= min_count] for run in unpacked_runs]
    )


def _propagate_frequent_to_blocks(
    runs: pa.Table, frequent: pa.Table, range_bits: int, sector_bits: int
) -> pa.Table:
    """Filter each block's fingerprints to those in its bundle's `frequent` set."""
    unpacked_runs = [
        _unpack(packed).cumsum() for packed in runs["fingerprints"].to_pylist()
    ]
    candidates = _unpack_full_fingerprints(frequent, range_bits) & (
        2 ** (range_bits + sector_bits) - 1
    )
    masks = np.split(
        np.isin(np.concatenate(unpacked_runs), candidates),
        np.cumsum([*map(len, unpacked_runs)]),
    )
    return _build_pointers(runs, [run[mask] for run, mask in zip(unpacked_runs, masks)])


def _build_pointers(runs: pa.Table, frequent: list[np.ndarray]) -> pa.Table:
    packed = pa.array(map(_pack_sorted, frequent), pa.binary())
    pointers = runs.select(["block", "range"]).append_column("fingerprints", packed)
    return pointers.filter([len(fingerprints) > 0 for fingerprints in frequent])


def _unpack_full_fingerprints(runs: pa.Table, range_bits: int) -> np.ndarray:
    """Unpack the fingerprints in `runs`, restoring the range id as their high bits."""
    packed_runs = zip(runs["range"].to_pylist(), runs["fingerprints"].to_pylist())
    unpacked_runs = (
        (range_id << range_bits) + _unpack(run).cumsum()
        for range_id, run in packed_runs
    )
    return np.concatenate([np.empty(0, np.int64), *unpacked_runs])


def _count_block_phrases(
    fingerprinter: _Fingerprinter, block: pa.Table, pointers: pa.Table
) -> pa.Table:
    """Extract a block's n-grams that match a frequent fingerprint and count them by exact text."""
    output_cols = {"range": [], "block": [], "lang": [], "phrases": [], "counts": []}
    if pointers.num_rows:
        block_id, lang, compressed = (
            block[name][0].as_py() for name in ("block", "lang", "text")
        )
        text = np.frombuffer(zstandard.decompress(compressed), np.uint8)
        candidates = _unpack_full_fingerprints(pointers, fingerprinter.range_bits)
        flat_text = pa.array([text.tobytes().replace(b"\n", b" ")], pa.large_binary())
        words = pc.split_pattern(flat_text, b" ").values
        space = pa.scalar(b" ", pa.large_binary())

        matched_phrases, matched_fingerprints = [], []
        ngrams = fingerprinter.ngrams(lang, text, block["n_words"][0].as_py())
        for extra_words, (first_words, fingerprints) in enumerate(ngrams):
            hits = np.flatnonzero(pc.is_in(fingerprints, pa.array(candidates)))
            word_cols = (
                words.take(first_words[hits] + i) for i in range(extra_words + 1)
            )
            matched_phrases.append(pc.binary_join_element_wise(*word_cols, space))
            matched_fingerprints.append(fingerprints[hits])
        occurrences = pa.concat_arrays(matched_phrases).dictionary_encode()
        phrase_ids = occurrences.indices.to_numpy()
        fingerprints = np.empty(len(occurrences.dictionary), np.int64)
        fingerprints[phrase_ids] = np.concatenate(matched_fingerprints)

        order = np.argsort(fingerprints)
        phrases = occurrences.dictionary.take(order).to_pylist()
        counts = np.bincount(phrase_ids)[order]
        for range_id, run in _split_by_range(
            fingerprints[order], fingerprinter.range_bits
        ):
            packed_phrases = zstandard.compress(b"\n".join(phrases[run]), 1)
            row = [range_id, block_id, lang, packed_phrases, _pack(counts[run])]
            for column, value in zip(output_cols.values(), row):
                column.append(value)
    dtypes = pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary()
    return pa.table(output_cols, pa.schema(zip(output_cols, dtypes)))


def _aggregate_phrase_counts(runs: pa.Table, min_count: int) -> pa.Table:
    """Sum one range's phrase counts by exact text, which resolves fingerprint collisions."""
    joined = pa.array(
        map(zstandard.decompress, runs["phrases"].to_pylist()), pa.binary()
    )
    phrases = pc.split_pattern(joined, b"\n")
    columns = {
        "lang": runs["lang"].take(phrases.value_parent_indices()),
        "phrase": phrases.values,
        "count": np.concatenate(
            [_unpack(packed) for packed in runs["counts"].to_pylist()]
        ),
    }
    grouped = pa.table(columns).group_by(["lang", "phrase"], use_threads=False)
    totals = grouped.aggregate([("count", "sum")]).rename_columns(
        {"count_sum": "occurrences"}
    )
    return totals.filter(pc.field("occurrences") >= min_count)


def _pack(numbers: np.ndarray) -> bytes:
    """Split integers into byte planes before compressing, as their high bytes are mostly zero."""
    width = 8 if numbers.max(initial=0) >= 2**32 else 4
    planes = numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def _pack_sorted(numbers: np.ndarray) -> bytes:
    return _pack(np.diff(numbers, prepend=0))


def _unpack(packed: bytes) -> np.ndarray:
    width = packed[0]
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8)
    return (
        planes.reshape(width, -1).T.copy().view(f"<u{width}").ravel().astype(np.int64)
    )
