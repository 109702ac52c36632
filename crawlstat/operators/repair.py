"""Repair of detected technologies against the technology catalog.

A page row is affected when one of its entries names a technology the
catalog does not know, or pairs a known technology with a category outside
that technology's catalog list (an empty category list does not count). On
affected rows, entries of unknown technologies are dropped and every kept
entry gets its catalog categories, in catalog order; technology and info are
kept and entry order is preserved. Other rows are unchanged.

Pages share few distinct technology arrays and fewer of those are affected. The
distinct arrays are checked against the catalog by a join; only the affected
ones are then joined back to the pages, as a side small enough for Spark to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TECH_TYPE = "array<struct<technology:string,categories:array<string>,info:array<string>>>"


def repair_technologies(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``affected`` and replace ``technologies`` with the repaired array."""
    arrays = pages.select(F.col("technologies").alias("tech_key")).where(F.col("tech_key").isNotNull()).distinct()
    entries = arrays.select("tech_key", F.posexplode("tech_key").alias("pos", "t"))
    cat = catalog.select(F.col("name").alias("cat_name"), F.col("categories").alias("cat_categories"))
    joined = entries.join(cat, F.col("t.technology") == F.col("cat_name"), "left")
    flagged = joined.select(
        "tech_key", "pos", "t", "cat_categories",
        (F.col("t").isNotNull() & F.col("t.technology").isNotNull() & F.col("cat_name").isNotNull()).alias("known"),
        (F.col("t.technology").isNotNull() & (
            F.col("cat_name").isNull()
            | F.coalesce(F.exists("t.categories", lambda c: c.isNotNull() & ~F.coalesce(
                F.array_contains(F.col("cat_categories"), c), F.lit(False))), F.lit(False))
        )).alias("bad"),
    )
    fixed = flagged.groupBy("tech_key").agg(
        F.max(F.col("bad").cast("int")).alias("bad"),
        F.array_sort(F.collect_list(F.when(F.col("known"), F.struct(
            "pos", F.named_struct(F.lit("technology"), F.col("t.technology"), F.lit("categories"),
                                  F.col("cat_categories"), F.lit("info"), F.col("t.info")).alias("e"))))).alias("kept"),
    ).where("bad = 1").select(
        "tech_key",
        F.lit(True).alias("affected"),
        F.transform("kept", lambda k: k["e"]).alias("repaired"),
    )
    out = pages.join(fixed, F.col("technologies") == F.col("tech_key"), "left")
    return out.withColumn("affected", F.coalesce("affected", F.lit(False))).withColumn(
        "technologies", F.when(F.col("affected"), F.col("repaired")).otherwise(F.col("technologies")).cast(TECH_TYPE)
    ).drop("tech_key", "repaired")
