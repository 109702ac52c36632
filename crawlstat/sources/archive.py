"""Import and audit of exported report files.

The archive is a table of files (``path``, ``body``). Histogram files live at
``reports/[lens/]YYYY_MM_DD/{metric}.json`` and hold a JSON array of bins;
time-series files live at ``reports/[lens/]{metric}.json`` and hold the whole
history. Lens, date and metric come from the path; a file without a lens
folder belongs to lens ``all``. Bodies are parsed on the executors, one file
per row; truncated or empty bodies yield no rows and are reported as corrupt
by the audit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.functions import json as J
from crawlstat.functions.lenses import LENS_NAMES

HISTOGRAM_PATH = r"^reports/(?:([^/]+)/)?([0-9]{4}_[0-9]{2}_[0-9]{2})/([^/]+)\.json$"
TIMESERIES_PATH = r"^reports/(?:([^/]+)/)?([^/]+)\.json$"
DATE_FOLDER = r"^[0-9]{4}_[0-9]{2}_[0-9]{2}$"

# Histogram metrics whose archived bins and volumes are whole numbers.
INTEGER_HISTOGRAMS = (
    "bytesCss", "bytesFont", "bytesHtml", "bytesImg", "bytesJs", "bytesOther", "bytesTotal", "bytesVideo",
    "compileJs", "evalJs", "fcp", "gzipSavings", "imgSavings", "offscreenImages", "optimizedImages",
    "speedIndex", "tcp", "ttci",
)

# The 37 histogram metrics, in catalog order.
HISTOGRAM_METRICS = (
    "bytesCss", "bytesHtml", "bytesOther", "bytesFont", "bytesImg", "bytesJs", "bytesTotal", "bytesVideo",
    "reqCss", "reqFont", "reqHtml", "reqImg", "reqJs", "reqOther", "reqTotal", "reqVideo",
    "ttci", "bootupJs", "compileJs", "dcl", "ol", "fcp", "speedIndex", "tcp",
    "gzipSavings", "imgSavings", "offscreenImages", "optimizedImages", "evalJs",
    "cruxCls", "cruxDcl", "cruxFcp", "cruxFp", "cruxLcp", "cruxOl", "cruxInp", "cruxTtfb",
)

# The crawl was run on the 1st and the 15th of each month through this year, then monthly.
TWICE_MONTHLY_UNTIL_YEAR = 2018


def folder_date(text: Column) -> Column:
    """A ``YYYY_MM_DD`` folder name as a date; malformed or impossible dates give null."""
    return F.when(text.rlike(DATE_FOLDER), F.try_to_timestamp(text, F.lit("yyyy_MM_dd")).cast("date"))


def _lens(folder: Column) -> Column:
    return F.when((folder == "") | folder.isNull(), F.lit("all")).otherwise(folder)


def _elements(body: Column) -> Column:
    return F.try_variant_get(J.parse(body), "$", "array<variant>")


def _num(e: Column, key: str) -> Column:
    return J.number_or_numeric_text(e, f"$.{key}")


def histogram_files(archive: DataFrame) -> DataFrame:
    """Archive rows whose path is a histogram file, with lens, date and metric."""
    return archive.select(
        "path", "body",
        _lens(F.regexp_extract("path", HISTOGRAM_PATH, 1)).alias("lens"),
        folder_date(F.regexp_extract("path", HISTOGRAM_PATH, 2)).alias("date"),
        F.regexp_extract("path", HISTOGRAM_PATH, 3).alias("metric"),
    ).where(F.col("path").rlike(HISTOGRAM_PATH) & F.col("date").isNotNull())


def timeseries_files(archive: DataFrame) -> DataFrame:
    """Archive rows whose path is a whole-history time-series file, with lens and metric."""
    folder = F.regexp_extract("path", TIMESERIES_PATH, 1)
    return archive.select(
        "path", "body", _lens(folder).alias("lens"), F.regexp_extract("path", TIMESERIES_PATH, 2).alias("metric"),
        folder.alias("folder"),
    ).where(F.col("path").rlike(TIMESERIES_PATH) & ~F.col("folder").rlike(DATE_FOLDER)).drop("folder")


def import_histograms(archive: DataFrame, metrics=None, paths=None) -> DataFrame:
    """One row per bin of every readable histogram file: client, date, metric, lens, volume, bin, pdf, cdf."""
    files = histogram_files(archive)
    if metrics is not None:
        files = files.where(F.col("metric").isin(*metrics))
    if paths is not None:
        files = files.where(F.col("path").isin(*paths))
    rows = files.select("date", "metric", "lens", F.explode(_elements(F.col("body"))).alias("e"))
    integer = F.col("metric").isin(*INTEGER_HISTOGRAMS)

    def rounded(c: Column) -> Column:
        return F.when(integer, F.floor(c + 0.5).cast("double")).otherwise(c)

    return rows.select(
        F.try_variant_get("e", "$.client", "string").alias("client"), "date", "metric", "lens",
        rounded(_num(F.col("e"), "volume")).alias("volume"),
        rounded(_num(F.col("e"), "bin")).alias("bin"),
        _num(F.col("e"), "pdf").alias("pdf"),
        _num(F.col("e"), "cdf").alias("cdf"),
    )


def import_timeseries_elements(archive: DataFrame, metrics=None) -> DataFrame:
    """One row per array element of every readable time-series file, the element kept as a map."""
    files = timeseries_files(archive)
    if metrics is not None:
        files = files.where(F.col("metric").isin(*metrics))
    rows = files.select("metric", "lens", F.explode(_elements(F.col("body"))).alias("e"))
    return rows.select(
        "metric", "lens",
        F.try_variant_get("e", "$.client", "string").alias("client"),
        F.try_to_timestamp(F.try_variant_get("e", "$.date", "string"), F.lit("yyyy_MM_dd")).cast("date").alias(
            "date"),
        F.try_variant_get("e", "$", "map<string,variant>").alias("values"),
    )


def import_timeseries(archive: DataFrame, metrics=None) -> DataFrame:
    """One row per element and value key: client, date, metric, lens, name, value."""
    elements = import_timeseries_elements(archive, metrics)
    entries = elements.select("client", "date", "metric", "lens", F.explode("values").alias("name", "v")).where(
        ~F.col("name").isin("client", "date", "timestamp"))
    return entries.select("client", "date", "metric", "lens", "name",
                          J.number_or_numeric_text(F.col("v")).alias("value"))


def calendar_dates(start: Column, end: Column) -> Column:
    """Array of crawl dates in [start, end]: every 1st, plus the 15th through 2018."""
    firsts = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("INTERVAL 1 MONTH"))
    both = F.flatten(F.transform(firsts, lambda d: F.array(
        d, F.when(F.year(d) <= TWICE_MONTHLY_UNTIL_YEAR, F.date_add(d, 14)))))
    return F.array_sort(F.filter(both, lambda d: d.isNotNull() & (d >= start) & (d <= end)))


def crawl_calendar(spark: SparkSession, archive: DataFrame, start=None, end=None) -> DataFrame:
    """Expected crawl dates in [start, end]; missing bounds default to the archive's date folders."""
    if start is None or end is None:
        folders = archive.select(F.explode(F.split("path", "/")).alias("part")).select(
            folder_date(F.col("part")).alias("d")).where(F.col("d").isNotNull())
        lo, hi = folders.agg(F.min("d"), F.max("d")).first()
        if lo is None:
            return spark.range(0).select(F.lit(None).cast("date").alias("date"))
        start = lo if start is None else start
        end = hi if end is None else end
    start, end = _as_date(start), _as_date(end)
    if start > end:
        raise ValueError(f"crawl calendar start {start} is after end {end}")
    return spark.range(1).select(F.explode(calendar_dates(F.lit(start), F.lit(end))).alias("date"))


def _as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def expected_histogram_paths(calendar: DataFrame) -> DataFrame:
    lenses = F.array(*[F.lit(x) for x in LENS_NAMES])
    metrics = F.array(*[F.lit(m) for m in HISTOGRAM_METRICS])
    rows = calendar.select("date", F.explode(lenses).alias("lens")).select(
        "date", "lens", F.explode(metrics).alias("metric"))
    folder = F.when(F.col("lens") == "all", F.lit("")).otherwise(F.concat("lens", F.lit("/")))
    return rows.select(
        F.concat(F.lit("reports/"), folder, F.date_format("date", "yyyy_MM_dd"), F.lit("/"), "metric",
                 F.lit(".json")).alias("path"), "metric", "lens", "date")


def audit_archive_files(spark: SparkSession, archive: DataFrame, start, end) -> DataFrame:
    """Each expected histogram file with status loaded, missing or corrupt."""
    expected = expected_histogram_paths(crawl_calendar(spark, archive, start, end))
    readable = archive.select("path", _elements(F.col("body")).isNotNull().alias("readable"))
    joined = expected.join(readable, "path", "left")
    status = F.when(F.col("readable").isNull(), "missing").when(F.col("readable"), "loaded").otherwise("corrupt")
    return joined.select("path", "metric", "lens", "date", status.alias("status"))


QUANTILES = ("p10", "p25", "p50", "p75", "p90")


def quantile_order_violations(elements: DataFrame) -> DataFrame:
    """Elements with two non-null quantiles out of order (an earlier one strictly greater)."""
    candidates = elements.where(F.exists(F.map_keys("values"), lambda k: k.isin(*QUANTILES)))
    vals = candidates.select("metric", "lens", "client", "date", *[
        J.number_or_numeric_text(F.element_at("values", F.lit(q))).alias(q) for q in QUANTILES])
    bad = F.lit(False)
    for i, a in enumerate(QUANTILES):
        for b in QUANTILES[i + 1:]:
            bad = bad | F.coalesce(F.col(a) > F.col(b), F.lit(False))
    return vals.where(bad)
