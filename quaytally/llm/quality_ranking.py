"""Document quality classifier trained on pairwise preferences.

In the Bradley-Terry model each document has a raw score (its strength), and one is preferred to
another with probability sigmoid(difference of their raw scores). Here the raw score is a weighted
sum of text features, so the weights minimise the logistic loss on pairwise feature differences. Raw
scores only rank documents; the filtering threshold is a quantile over the whole corpus.

Only the weights are fitted on a bounded sample. Features and the quantile cover every document.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaytally.folders import ensure_checkpoint_dir, materialize
from quaytally.llm.quality_rules import evaluate_once, compute_text_metrics

# Documents are assigned to folds by the CRC-32 of their id. One fold is held out from training.
FOLDS = 4
HELD_OUT_FOLD = 2
# Minimum score to keep a document, and the score of a document exactly at the threshold quantile.
KEEP_SCORE = 0.7
# Raw scores are bounded and rounded, which limits the distinct values an exact quantile must count.
STRENGTH_DECIMALS = 3
# L2 regularization keeps the weights finite when the preferences are linearly separable.
RIDGE_PENALTY = 1e-5
# Number of minority-class examples paired with each majority-class example.
PAIRS_PER_EXAMPLE = 4


class QualityModel(NamedTuple):
    """Weights for `quality_features`, and the minimum raw score (`cut`) to keep a document."""

    weights: list[float]
    cut: float


def classify_quality(
    spark: SparkSession, data_dir: str, *, max_examples: int = 50_000
) -> DataFrame:
    """Score each document's quality from 0 to 1, and predict 1 for scores of at least 0.7.

    The model is trained on at most `max_examples` labelled documents outside the held-out fold.
    Returns one row per input row; `held_out` is null when `doc_id` is null. Empty input returns no
    rows.
    """
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")

    corpus = docs.select(
        "doc_id", quality_features(F.col("text")).alias("features")
    ).checkpoint()
    model = fit_quality_model(
        corpus, labels.filter(~is_held_out(F.col("doc_id"))), max_examples
    )
    return corpus.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        quality_score(F.col("features"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def filter_by_model(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep rows whose `text` meets the model's threshold, preserving all columns and duplicates."""
    return docs.filter(
        quality_score(quality_features(F.col("text")), model) >= KEEP_SCORE
    )


def compute_document_features(
    docs: DataFrame, cached_features: DataFrame | None = None
) -> DataFrame:
    """Compute and materialize `identity` and `features` for each row of `docs` (doc_id, text).

    `cached_features` is the output of a previous call. Features are computed only for documents
    missing from it.
    """
    texts = docs.select(document_key(), "text")
    output_cols = "identity", quality_features(F.col("text")).alias("features")
    if cached_features is None:
        return materialize(texts.select(*output_cols))
    joined = materialize(
        texts.drop("text").join(cached_features.distinct(), "identity", "left")
    )
    cache_misses = joined.filter(F.isnull("features"))
    if cache_misses.isEmpty():
        return joined
    return materialize(
        joined.dropna().union(
            texts.join(cache_misses, "identity", "semi").select(*output_cols)
        )
    )


def filter_by_features(
    docs: DataFrame, doc_features: DataFrame, model: QualityModel
) -> DataFrame:
    """Filter like `filter_by_model`, using the `compute_document_features` output for `docs`."""
    is_rejected = quality_score(F.col("features"), model) < KEEP_SCORE
    # Materialize so that Spark knows the size. If small, it is broadcast and texts aren't shuffled.
    rejected_keys = materialize(
        doc_features.filter(is_rejected).select("identity").distinct()
    )
    return (
        docs.select(document_key(), F.struct("*").alias("document"))
        .join(rejected_keys, "identity", "left_anti")
        .select("document.*")
    )


def document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("identity")


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the fold held out for model evaluation."""
    return F.crc32(doc_id.cast("string")) % FOLDS == HELD_OUT_FOLD


def quality_features(text: Column, measures: Column | None = None) -> Column:
    """Build a feature vector with values from 0 to 1 for a full text. Null or empty text gives zeros.

    Pass the output of `compute_text_metrics` as `measures` to avoid recomputing it.
    """

    def build_features(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        n_chars = metrics["word_chars"]
        n_lines = metrics["n_lines"]
        ratios = [
            (n_words, n_words + 50),
            (n_words, n_chars),
            (metrics["n_symbols"], n_chars),
            (metrics["n_capitals"], n_chars),
            (metrics["n_digits"], n_chars),
            (metrics["n_exclamations"], n_chars),
            (metrics["n_stop_words"], n_words),
            (metrics["n_repeat_words"], n_words),
            (n_words - metrics["n_distinct_words"], n_words),
            (F.regexp_count(text, F.lit(r"(?<!\S)(\S++)\s++(?=\1(?!\S))")), n_words),
            (metrics["n_dup_lines"], n_lines),
            (metrics["n_bullet_lines"], n_lines),
            (metrics["n_ellipsis_lines"], n_lines),
        ]
        return F.array(
            *(F.zeroifnull(F.try_divide(count, total)) for count, total in ratios)
        )

    return evaluate_once(
        compute_text_metrics(text) if measures is None else measures, build_features
    )


def quality_score(features: Column, model: QualityModel) -> Column:
    """Compute a score from 0 to 1 that equals `KEEP_SCORE` when the raw score is `model.cut`."""
    inverse_odds = F.exp(model.cut - _raw_score(features, model.weights))
    return KEEP_SCORE / (KEEP_SCORE + (1 - KEEP_SCORE) * inverse_odds)


def fit_quality_model(
    corpus: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    reject_share: float | None = None,
) -> QualityModel:
    """Fit weights on `labels` (doc_id, quality) and a threshold on `corpus` (doc_id, features).

    The threshold is the `reject_share` quantile of all raw scores in the corpus; documents exactly
    at the threshold are kept. `reject_share` defaults to the expected fraction of low-quality
    documents in the corpus, estimated by calibrating raw scores against the labelled examples.

    At most `max_examples` labelled documents are used, sampled by id hash. Null labels and null ids
    are ignored, duplicates count once, and conflicting labels resolve to the lowest. Unless both
    classes are present, the model keeps every document. `corpus` is read several times, so
    checkpoint it first.
    """
    ensure_checkpoint_dir(corpus.sparkSession)
    corpus = corpus.select("doc_id", "features")
    binary_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("is_good")).dropna()
    )
    examples = (
        corpus.distinct()
        .join(binary_labels, "doc_id")
        .orderBy(F.xxhash64("doc_id"), "features")
        .limit(max_examples)
        .checkpoint()
    )
    weights = fit_bradley_terry(
        build_preference_pairs(examples), PAIRS_PER_EXAMPLE * max_examples
    )
    if not weights:
        return QualityModel(weights=[], cut=0.0)

    raw_score = _raw_score(F.col("features"), weights)
    if reject_share is None:
        # Platt scaling: fit a logistic curve from the raw score to the probability of good quality.
        sign = F.when(F.col("is_good"), 1.0).otherwise(-1.0)
        signed_features = np.array(examples.select(sign * raw_score, sign).collect())
        slope, intercept = _minimise_logistic_loss(signed_features)
        expected_negatives = F.round(
            F.sum(1 / (1 + F.exp(slope * raw_score + intercept)))
        )
        reject_share = corpus.agg(expected_negatives / F.count("*")).first()[0]
    return QualityModel(
        weights, cut=corpus.agg(F.percentile(raw_score, reject_share)).first()[0]
    )


def build_preference_pairs(examples: DataFrame) -> DataFrame:
    """Pair the features of positive examples (`winner`) with those of negative ones (`loser`).

    `examples` (doc_id, features, is_good) is a bounded sample. Each majority-class example is
    paired with `PAIRS_PER_EXAMPLE` minority-class examples, so the number of pairs grows linearly
    rather than quadratically.
    """
    class_counts = dict(examples.groupBy("is_good").count().collect())
    good_is_majority = class_counts.get(True, 0) >= class_counts.get(False, 0)
    n_minority = class_counts.get(not good_is_majority, 1)

    row_idx = (
        F.row_number().over(Window.partitionBy("is_good").orderBy("doc_id", "features"))
        - 1
    )
    minority = examples.filter(F.col("is_good") != good_is_majority).select(
        row_idx.alias("opponent"),
        F.col("features").alias("loser" if good_is_majority else "winner"),
    )
    majority = (
        examples.filter(F.col("is_good") == good_is_majority)
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.lit(PAIRS_PER_EXAMPLE))))
        .select(
            F.pmod(F.xxhash64("doc_id", "draw"), n_minority).alias("opponent"),
            F.col("features").alias("winner" if good_is_majority else "loser"),
        )
    )
    return majority.join(minority, "opponent").select("winner", "loser")


def fit_bradley_terry(pairs: DataFrame, max_pairs: int) -> list[float]:
    """Fit Bradley-Terry weights to pairs of `winner` and `loser` feature vectors.

    The pairs may come from labels, human raters or a judge model. At most `max_pairs` are used,
    sampled by hash. Pairs with a null side are ignored. Returns an empty list if no pairs remain.
    """
    sample = (
        pairs.dropna(subset=["winner", "loser"])
        .select(F.zip_with("winner", "loser", lambda x, y: x - y).alias("difference"))
        .orderBy(F.xxhash64("difference"))
        .limit(max_pairs)
        .toArrow()
    )
    if not sample.num_rows:
        return []
    values = sample["difference"].combine_chunks().flatten().to_numpy()
    return _minimise_logistic_loss(values.reshape(sample.num_rows, -1))


def _minimise_logistic_loss(rows: np.ndarray, max_steps: int = 100) -> list[float]:
    """Minimise the mean of log(1 + exp(-row . weights)) plus an L2 penalty by damped Newton steps."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -rows @ weights).mean()
            + RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(rows.shape[1])
    for _ in range(max_steps):
        error_prob = np.exp(-np.logaddexp(0, rows @ weights))
        gradient = RIDGE_PENALTY * weights - rows.T @ error_prob / len(rows)
        hessian = (rows.T * (error_prob * (1 - error_prob))) @ rows / len(rows)
        step = np.linalg.solve(hessian + RIDGE_PENALTY * np.eye(len(weights)), gradient)
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return weights.tolist()


def _raw_score(features: Column, weights: list[float]) -> Column:
    terms = F.zip_with(
        features, F.lit(weights).cast("ARRAY<DOUBLE>"), lambda x, weight: x * weight
    )
    total = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + F.zeroifnull(term))
    return F.round(total, STRENGTH_DECIMALS)
