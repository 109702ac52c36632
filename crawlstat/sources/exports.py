"""Exports: report files in the public layout, CSV lists and document collections.

Histogram and time-series files are built as one row per file (``path``,
``body``): bins are grouped per file on the executors, sorted, and rendered
as a JSON array. Every file is bounded by its own bins, never by the table.
``write_documents`` writes them with Spark into the export root, on any storage that
Spark can write to. Document collections are written as JSON Lines, one
folder per collection.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlstat.sources.storage import default_warehouse

EXPORTS_CONF = "spark.crawlstat.exports"

# Quotes are doubled inside quoted fields, and a field may hold line breaks.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true"}

# Value columns of each time-series shape.
TIMESERIES_VALUES = ("p10", "p25", "p50", "p75", "p90", "num_urls", "percent", "urls")


def default_export_root(spark: SparkSession) -> str:
    root = spark.conf.get(EXPORTS_CONF, None)
    return (root or default_warehouse(spark) + "/exports").rstrip("/")


def _lens_folder(lens) -> F.Column:
    return F.when(lens == "all", F.lit("")).otherwise(F.concat(lens, F.lit("/")))


def histogram_documents(histograms: DataFrame) -> DataFrame:
    """One (path, body) per metric, lens and date: bins ordered by client, then bin with null first."""
    item = F.struct(
        F.col("client").alias("c"), F.col("bin").isNotNull().alias("has_bin"), F.col("bin").alias("b"),
        F.to_json(F.struct("client", "volume", "bin", "pdf", "cdf"), {"ignoreNullFields": "false"}).alias("j"))
    files = histograms.groupBy("metric", "lens", "date").agg(F.array_sort(F.collect_list(item)).alias("items"))
    return files.select(
        F.concat(F.lit("reports/"), _lens_folder(F.col("lens")), F.date_format("date", "yyyy_MM_dd"), F.lit("/"),
                 "metric", F.lit(".json")).alias("path"),
        F.concat(F.lit("["), F.array_join(F.transform("items", lambda i: i["j"]), ","), F.lit("]")).alias("body"),
    )


def timeseries_documents(timeseries: DataFrame, value_columns: dict[str, tuple[str, ...]]) -> DataFrame:
    """One (path, body) per metric and lens over all dates: date ascending, then client descending."""
    per_metric, metrics = [], {}
    for metric, cols in value_columns.items():
        metrics.setdefault(tuple(cols), []).append(metric)
    for cols, names in metrics.items():
        rows = timeseries.where(F.col("metric").isin(*names))
        obj = F.to_json(F.struct(
            "client", F.date_format("date", "yyyy_MM_dd").alias("date"),
            (F.unix_date("date").cast("long") * F.lit(86400000)).cast("string").alias("timestamp"),
            *cols), {"ignoreNullFields": "false"})
        per_metric.append(rows.select("metric", "lens", "date", "client", obj.alias("j")))
    if not per_metric:
        return timeseries.sparkSession.createDataFrame([], "path string, body string")
    items = per_metric[0]
    for more in per_metric[1:]:
        items = items.unionByName(more)
    item = F.struct(F.col("date").alias("d"), F.col("client").alias("c"), F.col("j"))
    files = items.groupBy("metric", "lens").agg(F.collect_list(item).alias("items"))
    ordered = F.array_sort("items", lambda a, b: F.when(a["d"] < b["d"], -1).when(a["d"] > b["d"], 1)
                           .when(a["c"] > b["c"], -1).when(a["c"] < b["c"], 1).otherwise(0))
    return files.select(
        F.concat(F.lit("reports/"), _lens_folder(F.col("lens")), "metric", F.lit(".json")).alias("path"),
        F.concat(F.lit("["), F.array_join(F.transform(ordered, lambda i: i["j"]), ","), F.lit("]")).alias("body"),
    )


def history_documents(values: DataFrame) -> DataFrame:
    """One (path, body) per metric and lens of a long time series (metric, lens, client, date, name, value).

    Laid out like ``timeseries_documents``. Values that are repeated for a client and date make an object of their own.
    """
    same = Window.partitionBy("metric", "lens", "client", "date", "name").orderBy("value")
    objects = values.withColumn("copy", F.row_number().over(same)).groupBy("metric", "lens", "client", "date", "copy").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("name", "value")))).alias("values"))
    options = {"ignoreNullFields": "false"}
    head = F.to_json(F.struct("client", F.date_format("date", "yyyy_MM_dd").alias("date"),
                              (F.unix_date("date").cast("long") * F.lit(86400000)).cast("string").alias("timestamp")), options)
    whole = F.concat(F.regexp_replace(head, r"\}$", ","), F.substr(F.to_json("values", options), F.lit(2)))
    item = F.struct(F.col("date").alias("d"), F.col("client").alias("c"), F.col("copy"), whole.alias("j"))
    files = objects.groupBy("metric", "lens").agg(F.collect_list(item).alias("items"))
    # Two stable orders: clients descending, then dates ascending with undated ones first.
    clients = F.reverse(F.array_sort(F.transform("items", lambda i: F.struct(i["c"].alias("c"), i["copy"].alias("copy"), i["d"].alias("d"), i["j"].alias("j")))))
    ordered = F.array_sort(F.transform(clients, lambda i, k: F.struct(i["d"].isNotNull().alias("dated"), i["d"].alias("d"), k.alias("k"), i["j"].alias("j"))))
    return files.select(
        F.concat(F.lit("reports/"), _lens_folder(F.col("lens")), "metric", F.lit(".json")).alias("path"),
        F.concat(F.lit("["), F.array_join(F.transform(ordered, lambda i: i["j"]), ","), F.lit("]")).alias("body"))


def write_documents(documents: DataFrame, root: str) -> None:
    """Write each (path, body) row, paths being unique, as the file ``root/path``, ended by a line break.

    Spark writes the bodies to a new folder beside the targets, one file for each path, on any storage it
    can write to. Only when all are there does each take its place, by a rename that replaces an older file. A
    failed task or job therefore leaves no partial file.
    """
    staging = f"{root.rstrip('/')}/_writing-{uuid.uuid4().hex}"
    documents.select(F.col("body").alias("value"), "path").write.partitionBy("path").text(staging)
    spark = documents.sparkSession
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop.fs
    folder = hadoop.Path(staging)
    fs = folder.getFileSystem(conf)
    files = hadoop.FileContext.getFileContext(fs.getUri(), conf)
    replace = gateway.new_array(hadoop.Options.Rename, 1)
    replace[0] = hadoop.Options.Rename.OVERWRITE
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName

    def put(part) -> None:
        path = unescape(part.getParent().getName().split("=", 1)[1])
        target = hadoop.Path(f"{root.rstrip('/')}/{path}")
        fs.mkdirs(target.getParent())
        files.rename(fs.makeQualified(part), fs.makeQualified(target), replace)

    # The number of files is that of the reports; renames mostly wait for the storage.
    written = [s.getPath() for s in fs.globStatus(hadoop.Path(f"{staging}/path=*/part-*")) or []]
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(put, written))
    fs.delete(folder, True)


def write_collections(documents: DataFrame, root: str) -> None:
    """Write (collection, doc) rows as JSON Lines, one folder per collection."""
    documents.select("collection", F.col("doc").alias("value")).write.mode("overwrite").partitionBy(
        "collection").text(root)


def write_single_csv(spark: SparkSession, df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` with a header as the one file ``root/name`` and return its path."""
    folder = f"{root}/{name}.parts"
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(folder)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(folder)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(f"{root}/{name}")
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, parts[0], fs, target, False, True, conf)
    fs.delete(src_dir, True)
    return f"{root}/{name}"
