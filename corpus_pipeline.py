"""From raw documents to training pieces, in five stages.

Each stage takes (spark, docs, data_dir) and returns what it keeps. Between
stages the documents are written as Parquet and read again, so a stage that
fails can start from the one before it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm import decontamination, pieces, quality, secrets, simhash
from clickpulse.llm.storage import stage
from clickpulse.session import table_path


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Replace doc_id by a key of id and text, as ids may be null or repeated.
    Keys sort by id, null ids last, and only equal rows share one."""
    kind = docs.schema["doc_id"].dataType
    return docs.withColumn("doc_id", F.struct(
        F.col("doc_id").isNull().alias("missing"), F.coalesce("doc_id", F.lit("0").cast(kind)).alias("id"),
        F.md5(F.coalesce("text", F.lit("")).cast("binary")).alias("digest")))


def with_ids(keyed: DataFrame) -> DataFrame:
    """Put the ids back in place of the keys."""
    return keyed.withColumn("doc_id", F.when(~F.col("doc_id.missing"), F.col("doc_id.id")))


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    scored = quality.score(docs.select(F.struct("*").alias("row"), "text"), quality.quality_model(docs, labels))
    return scored.where(F.col("score") >= quality.ACCEPTED).select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.
    Documents with a null or repeated id count as documents of their own."""
    keyed = with_row_keys(docs)
    groups = simhash.near_duplicates(keyed, shingle=4, radius=4)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return with_ids(keyed.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    keyed = with_row_keys(docs)
    found = decontamination.leaks(keyed, spark.read.parquet(table_path(data_dir, "benchmark")))
    return with_ids(keyed.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mask; every document stays."""
    keyed = with_row_keys(docs)
    return with_ids(secrets.redact(keyed, secrets.scan(keyed.select("doc_id", "text", F.col("source").alias("path")))))


def to_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts; one merge in ten is dropped, by a fixed seed."""
    model = pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode(docs.select("doc_id", "lang", "source", "text"), model)


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("piece encoding", to_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
