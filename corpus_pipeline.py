"""Turn a raw text corpus into packed training sequences.

Each stage takes all documents that the one before it kept. Stages that filter
return the columns of their input; the last returns the place of every token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm import decontamination, language_id, near_duplicates, packing, quality
from tickerlake.llm.tables import write_once
from tickerlake.llm.tokens import tokenizer_path


_ROW = ["__row", "text"]


def _rows(docs: DataFrame) -> DataFrame:
    """Texts beside the rest of their rows, so that no result column can replace one of theirs."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("__row"), "text")


def _columns(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*[F.col("text") if c == "text" else F.col("__row").getField(c).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that ``lang`` names.

    If it names none, every document with a letter stays.
    """
    pieces = tokenizer_path("piece_bpe_32k.model")
    found = language_id.identify(_rows(docs), language_id.train(docs, pieces), pieces, keep=_ROW)
    return _columns(found.where("known"), docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that resemble those labelled as poor."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = quality.fit(docs, labels, label_col="quality")
    return _columns(quality.rate(_rows(docs), model, keep=_ROW).where("score >= 0.3"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-equal texts, and one of repeated rows."""
    groups = near_duplicates.near_duplicate_groups(docs)
    rest = docs.join(groups.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    same = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy("doc_id")
    return rest.withColumn("__copy", F.row_number().over(same)).where("__copy = 1").drop("__copy")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_leaks(_rows(docs), benchmark, keep=_ROW)
    return _columns(found.where(F.size("leaks") == 0), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its place in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the written result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
