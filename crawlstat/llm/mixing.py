"""Repeat or thin out the documents of each source so that sources reach target shares of words."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.session import materialize

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def _size(text: str = "text") -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target): the words that each source should give.

    Sources in order of their names, the null one last, take the weights in turn. They share the
    words of the whole corpus by weight. None gives more than ``most`` times what it has; what is
    left over is shared among the others again until none is above.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(sizes.orderBy(F.asc_nulls_last("source")).withColumn("at", F.monotonically_increasing_id()))
    # The id has the sorted partition in its upper bits and the row in the lower 33.
    part = F.shiftright("at", 33)
    counts = sources.groupBy(part.alias("part")).count().orderBy("part").collect()
    before = accumulate((r["count"] for r in counts), initial=0)
    offsets = sized.sparkSession.createDataFrame([(r["part"], n) for r, n in zip(counts, before)], "part long, before long")
    rank = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1)
    weight = F.get(F.array(*map(F.lit, weights)), (rank % len(weights)).cast("int"))
    sources = sources.join(offsets, part == F.col("part"), "left").select("source", "source_size", weight.alias("weight"))
    sources = materialize(sources)

    cap, level, capped = F.col("source_size") * most, 0.0, -1
    while True:
        above = F.col("weight") * level > cap
        n, full, total, free = sources.agg(
            F.count_if(above), F.sum(F.when(above, cap).otherwise(0)), F.sum("source_size"), F.sum(F.when(~above, F.col("weight")).otherwise(0))
        ).first()
        if n == capped or not free:
            break
        capped, level = n, (total - full) / free
    return sources.select("source", "source_size", F.least(cap.cast("double"), F.col("weight") * level).alias("target"))


def copies(rate: Column, key: Column, seed: int = 0) -> Column:
    """The whole part of ``rate``, and one more with the probability of its fraction, drawn from the key's hash."""
    draw = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    return (F.floor(rate) + F.when(draw < rate - F.floor(rate), 1).otherwise(0)).cast("int")


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """``documents`` with size, source_size, target and copies, the times that the mix takes each.

    Each document is taken floor(target / source_size) times, and once more with the rest as
    probability, drawn from its id and text, so reruns agree and rows without id have draws of their own. Empty texts and sources without words are not
    taken. Columns of these names in ``documents`` are replaced.
    """
    documents = documents.drop("size", "source_size", "target", "copies")
    sized = materialize(documents.select("source", _size().alias("size")).groupBy("source").agg(F.sum("size").alias("size")))
    targets = source_targets(sized, weights, most).withColumnRenamed("source", "_source")
    rate = F.least(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), F.lit(float(most)))
    return (
        documents.withColumn("size", _size()).join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        .withColumn("copies", F.when(F.col("size") > 0, copies(rate, F.xxhash64("doc_id", "text"), seed)).otherwise(0))
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """Every copy that the mix takes, numbered from 1 in ``copy``."""
    mix = mix_sources(documents).where("copies > 0")
    return mix.select(*(c for c in documents.columns if c != "copy"), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of each document, with the size and target of its source."""
    mix = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
