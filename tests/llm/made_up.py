"""Small test corpora. All texts, addresses and insults here are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = """
    size shard slot point node number row document identity item bin offset piece length ids part
    score features rank block epoch start fingerprint component leader name key payload a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "two words",
    "just three words",
    "Ünïcode\xa0stays\u2003ONE word, İ ΣΑΣ 東京 \N{SHIP} e\u0301\x85x\x1cy \0",
    "a line\r\na line\na line\n\n \n \na line",
    "it's <|endoftext|> they'll  pay 1,000.50...\n\n\nNow\n Then ,so .\n",
    "#1 *a* $5 100% & | <b> " * 12,
    "same " * 70,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of synthetic words mixed with English stop words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sa vel or ni pe dra un".split()

    def generate_word() -> str:
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "with"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    sentences = (
        " ".join(generate_word() for _ in range(min(12, words - offset)))
        for offset in range(0, words, 12)
    )
    return "".join(
        line.capitalize() + "." + rng.choice("  \n") for line in sentences
    ).strip()


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(seed).split()
    variants = [
        " ".join(f"{word}###" for word in words),
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(word for word in words[:12] for _ in range(10)),
    ]
    return variants[seed % 4]


def make_edge_case_documents() -> list[tuple]:
    """Return (doc_id, text, source) rows with unusual and long texts, skew and many duplicates."""
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 60_000),
        *(prose(n, 5 * n) for n in range(1, 90)),
    ]
    texts += [prose(500)] * 50 + [None, ""]
    sources = ["hot", "b", "hot", "Z", None, "\xe9", "hot", "", "\N{SHIP}", "\uffee"]
    return [
        (7 * n - 300, text, sources[n % len(sources)]) for n, text in enumerate(texts)
    ]


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(
    spark: SparkSession, rows: list[tuple], name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(name, rows)).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def write_tables(directory: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables to a directory as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        table = to_arrow_table(name, tables.get(name, []))
        if name == "documents":
            table = table.append_column("lang", pa.nulls(len(table), pa.string()))
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)
