"""Prepare a table of documents for training: known language, no near copies, no benchmark text, no secrets, mixed sources."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.llm import benchmark, language, mixing, secrets, simhash

#: The columns of documents that stages hand on.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose language is likelier than not; those without letters, or in a language that too few declare, have none.

    The lang column is what the document declares, and its source takes the place of a host.
    """
    found = language.identify(docs.select(*COLUMNS, F.col("lang").alias("declared"), F.col("source").alias("host")))
    return found.where((F.col("probability") >= 0.5) & (F.col("language") != language.UNKNOWN)).select(*COLUMNS)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id if any has one."""
    return simhash.one_of_each(docs.select(*COLUMNS))


def no_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return benchmark.without_benchmark(docs.select(*COLUMNS), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def masked_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials; n_chars follows the new text."""
    masked = secrets.without_secrets(docs.select(*COLUMNS))
    return masked.withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target shares; ``copy`` numbers the repeats."""
    return mixing.mixed_documents(docs.select(*COLUMNS))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_near_copies),
    ("benchmark", no_benchmark_text),
    ("secrets", masked_secrets),
    ("mixing", mixed_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written to the shared checkpoint folder and read again.

    A stage's folder is deleted once the next one is written, so only the result stays.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    docs, run_id = spark.read.parquet(f"{data_dir}/documents.parquet"), uuid.uuid4().hex
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    before = None
    for name, stage in STAGES:
        path = f"{folder}/corpus-{run_id}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            before.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(before, True)
        before = hadoop.Path(path)
    return docs
