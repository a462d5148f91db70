"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

    spark-submit --conf spark.checkpoint.dir=SHARED_DIR corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous one. Outputs are written to Parquet and read
back, so a lost executor or an interrupted run recomputes at most one stage. Empty input produces
empty output.
"""

import argparse

from pyspark import SparkConf
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quaytally.__main__ import SESSION_SETTINGS
from quaytally.folders import (
    list_committed_versions,
    ensure_checkpoint_dir,
    reserve_next_version,
    create_scratch_dir,
    materialize,
)
from quaytally.llm.mixing import DEFAULT_WEIGHTS, mix_sources, repeat_documents
from quaytally.llm.near_duplicates import drop_near_duplicates
from quaytally.llm.packing import tokenize_and_chunk, pack_pieces
from quaytally.llm.quality_ranking import (
    document_key,
    filter_by_features,
    fit_quality_model,
    is_held_out,
    compute_document_features,
    quality_features,
)
from quaytally.llm.quality_rules import DEFAULT_RULES, evaluate_once, evaluate_rules

# Temp view that caches the text features computed by the quality rules stage. Features are keyed
# by id and text, so the classifier returns the same result with or without the cache.
MEASURED_VIEW = "corpus_pipeline_measured"


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with no text.

    Only the text is evaluated. Null ids, duplicate rows and extra columns pass through unchanged.
    """
    ensure_checkpoint_dir(spark)
    text = F.col("text")

    def with_features(rule_result: Column) -> Column:
        features = quality_features(text, measures=rule_result)
        return F.struct(rule_result["kept"].alias("kept"), features.alias("features"))

    rule_result = evaluate_once(evaluate_rules(text, DEFAULT_RULES), with_features)
    evaluated_df = docs.select(
        F.struct("*").alias("document"), document_key(), rule_result.alias("verdict")
    ).checkpoint()
    materialize(
        evaluated_df.select("identity", "verdict.features")
    ).createOrReplaceTempView(MEASURED_VIEW)
    return evaluated_df.filter(F.col("verdict.kept")).select("document.*")


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    The model and its quantile threshold are fit on the raw corpus: the rules leave too few negative
    examples to train on, and a quantile of the filtered corpus would reject clean documents.
    Features are reused rather than recomputed. Null ids, duplicate rows and extra columns pass
    through.
    """
    raw_df = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{sf_dir}/labels.parquet")

    cached_features_df = (
        spark.table(MEASURED_VIEW) if spark.catalog.tableExists(MEASURED_VIEW) else None
    )
    features_df = compute_document_features(raw_df, cached_features_df)
    corpus_df = features_df.select("identity.doc_id", "features")
    model = fit_quality_model(
        corpus_df, labels_df.filter(~is_held_out(F.col("doc_id")))
    )
    return filter_by_features(docs, compute_document_features(docs, features_df), model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Null ids sort last, and identical rows are reduced to one. Extra columns are preserved.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size, using at most three epochs.

    Rows are returned in mix order and deduplicated by id and source, with nulls treated as equal.
    Documents with no words are dropped, and extra columns are preserved.
    """
    return repeat_documents(
        docs, mix_sources(docs, DEFAULT_WEIGHTS, budget=1.0, max_epochs=3)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each piece of each document, including repeats, a position in a training sequence.

    Each piece carries its token `ids` and their checksum; `packing.assemble_sequences` combines
    pieces into sequence rows. Sequences are numbered in document order, which is the mix order.
    Null ids stay null, and a null text yields only the end-of-document token. `doc_id` is the only
    input column carried over.
    """
    pieces_df = tokenize_and_chunk(docs, carried=[_row_position(docs).alias("place")])
    return pack_pieces(pieces_df, order=["place", "piece"], keep_order=True).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


def _row_position(docs: DataFrame) -> Column:
    """Return a sort key for the rows' write order, or their current order if not file-backed."""
    try:
        file_metadata = docs.metadataColumn("_metadata")
    except AnalysisException:
        return F.monotonically_increasing_id()
    part_number = F.regexp_extract(
        file_metadata["file_name"], r"^part-(\d+)", 1
    ).try_cast("bigint")
    return F.struct(part_number.alias("part"), file_metadata["row_index"].alias("row"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each stage writes to `<output_dir>/<stage>`. Stages with committed output are skipped, so
    repeating the call resumes an interrupted run. Use a new output directory for new input.
    """
    output_dir = output_dir or create_scratch_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        if not list_committed_versions(spark, stage_dir):
            stage(spark, docs, sf_dir).write.parquet(
                reserve_next_version(spark, stage_dir)
            )
        docs = spark.read.parquet(list_committed_versions(spark, stage_dir)[-1])
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents and labels"
    )
    parser.add_argument("output_dir", help="the folder for the result of each stage")
    arguments = parser.parse_args()
    settings = (
        SparkConf().setAppName("corpus_pipeline").setAll(list(SESSION_SETTINGS.items()))
    )
    session = SparkSession.builder.config(conf=settings).getOrCreate()
    run(session, arguments.data_dir, arguments.output_dir)
