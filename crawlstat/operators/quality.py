"""Data quality gates. Each check returns a DataFrame of violations; empty means pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlstat.sources.tables import CLIENTS


def corrupt_technology_pages(pages: DataFrame, technologies: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct page URLs carrying an unknown technology, an unknown category or an empty category list."""
    entries = pages.select("page", F.explode("technologies").alias("t")).where(F.col("t").isNotNull())
    techs = technologies.select(F.col("name").alias("tech_name")).distinct()
    cats = categories.select(F.col("name").alias("cat_name")).distinct()
    unknown_tech = entries.where(F.col("t.technology").isNotNull()).join(
        techs, F.col("t.technology") == F.col("tech_name"), "left_anti").select("page")
    empty = entries.where(F.size("t.categories") == 0).select("page")
    cat_rows = entries.select("page", F.explode("t.categories").alias("c")).where(F.col("c").isNotNull())
    unknown_cat = cat_rows.join(cats, F.col("c") == F.col("cat_name"), "left_anti").select("page")
    return unknown_tech.unionByName(empty).unionByName(unknown_cat).distinct()


def check_corrupt_technologies(pages: DataFrame, technologies: DataFrame, categories: DataFrame,
                               threshold: int = 200) -> DataFrame:
    """One row (cnt_pages) when more than ``threshold`` distinct pages are corrupt, else none."""
    bad = corrupt_technology_pages(pages, technologies, categories)
    return bad.agg(F.count(F.lit(1)).alias("cnt_pages")).where(F.col("cnt_pages") > threshold)


def expected_clients(spark) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in CLIENTS])).alias("client"))


def check_pages_per_client(pages: DataFrame, floor: int = 20_000_000) -> DataFrame:
    """Expected clients with fewer distinct pages than ``floor``, an absent client counting 0."""
    counts = pages.where(F.col("client").isin(*CLIENTS)).groupBy("client").agg(
        F.count_distinct("page").alias("cnt_pages"))
    full = expected_clients(pages.sparkSession).join(counts, "client", "left")
    return full.select("client", F.coalesce("cnt_pages", F.lit(0)).alias("cnt_pages")).where(
        F.col("cnt_pages") < floor)


def check_country_coverage(country_summary: DataFrame, floor: int = 236) -> DataFrame:
    """One row (countries) when fewer than ``floor`` distinct countries are present."""
    return country_summary.agg(F.count_distinct("country_code").alias("countries")).where(
        F.col("countries") < floor)


def check_device_coverage(device_summary: DataFrame, devices: int = 3, ranks: int = 10) -> DataFrame:
    """One row (devices, ranks) unless there are exactly ``devices`` devices and ``ranks`` rank buckets."""
    agg = device_summary.agg(F.count_distinct("device").alias("devices"), F.count_distinct("rank").alias("ranks"))
    return agg.where(~((F.col("devices") == devices) & (F.col("ranks") == ranks)))


# Checks on report histories -----------------------------------------------------------------------

CDF_TOLERANCE = 1e-9


def check_cdf(histograms: DataFrame) -> DataFrame:
    """Histogram groups whose cdf falls between bins or does not end at 1."""
    from pyspark.sql import Window

    group = ["metric", "lens", "date", "client"]
    per_bin = histograms.where(F.col("cdf").isNotNull()).groupBy(*group, "bin").agg(
        F.max("cdf").alias("max_cdf"), F.min("cdf").alias("min_cdf"))
    ordered = Window.partitionBy(*group).orderBy(F.col("bin").asc_nulls_first())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    flagged = per_bin.withColumn("prev_max", F.max("max_cdf").over(before)).withColumn(
        "rn_desc", F.row_number().over(Window.partitionBy(*group).orderBy(F.col("bin").desc_nulls_last())))
    agg = flagged.groupBy(*group).agg(
        F.max(F.coalesce(F.col("prev_max") - F.col("min_cdf") > CDF_TOLERANCE, F.lit(False))).alias("falls"),
        F.max(F.when(F.col("rn_desc") == 1, F.col("max_cdf"))).alias("last_cdf"))
    return agg.where(F.col("falls") | (F.abs(F.col("last_cdf") - 1) > CDF_TOLERANCE)).select(
        "metric", "lens", "date", "client", "falls", "last_cdf")


def find_date_gaps(timeseries: DataFrame, calendar_dates, known_gaps: DataFrame | None = None) -> DataFrame:
    """Crawl dates missing inside each series' span, except documented gaps.

    ``calendar_dates(start, end)`` builds the array of expected dates of a span,
    so each series generates its own expected dates with no join.
    """
    series = ["metric", "lens", "client"]
    present = timeseries.where(F.col("date").isNotNull()).select(*series, "date").distinct()
    spans = present.groupBy(*series).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    expected = spans.select(*series, F.explode(calendar_dates(F.col("lo"), F.col("hi"))).alias("date"))
    # Series keys may be null (an element without a client), so present dates match null-safely.
    seen = present.select(*[F.col(c).alias(f"p_{c}") for c in [*series, "date"]])
    missing = expected.join(seen, [expected[c].eqNullSafe(seen[f"p_{c}"]) for c in [*series, "date"]], "left_anti")
    if known_gaps is not None:
        missing = missing.join(known_gaps.select("metric", "date"), ["metric", "date"], "left_anti")
    return missing.select(*series, "date")


def check_histogram_volumes(histograms: DataFrame, timeseries: DataFrame, metrics) -> DataFrame:
    """Histogram volume totals that disagree with the page count of the same lens, date and client."""
    keys = ["lens", "date", "client"]
    totals = histograms.where(F.col("metric").isin(*metrics)).groupBy("metric", *keys).agg(
        F.sum("volume").alias("volume_total"))
    urls = timeseries.where((F.col("metric") == "numUrls") & (F.col("name") == "urls")).groupBy(*keys).agg(
        F.max("value").alias("num_urls"))
    urls = urls.select(*[F.col(c).alias(f"u_{c}") for c in keys], "num_urls")
    joined = totals.join(urls, [totals[c].eqNullSafe(urls[f"u_{c}"]) for c in keys], "left")
    return joined.where(F.col("num_urls").isNull() | (F.abs(F.col("volume_total") - F.col("num_urls")) > 0.5)).select(
        "metric", "lens", "date", "client", "volume_total", "num_urls")


VALUE_TOLERANCE = 0.001
SHARE_TOLERANCE = 0.0001


def reconcile_timeseries(archive: DataFrame, table: DataFrame) -> DataFrame:
    """Value-by-value differences between archived and recomputed time series."""
    keys = ["metric", "lens", "client", "date", "name"]
    a = archive.select(*keys, F.col("value").alias("archive_value"), F.lit(True).alias("_a"))
    t = table.select(*keys, F.col("value").alias("table_value"), F.lit(True).alias("_t"))
    j = a.join(t, keys, "full")
    differs = (
        F.col("_a").isNull() | F.col("_t").isNull()
        | (F.col("archive_value").isNull() != F.col("table_value").isNull())
        | F.coalesce(F.abs(F.col("archive_value") - F.col("table_value")) >= VALUE_TOLERANCE, F.lit(False))
    )
    return j.where(differs).select(*keys, "archive_value", "table_value")


def reconcile_histograms(archive: DataFrame, table: DataFrame) -> DataFrame:
    """Bin-by-bin differences between archived and recomputed histograms (null bins match)."""
    keys = ["metric", "lens", "date", "client"]
    a = archive.select(*keys, "bin", *[F.col(c).alias(f"archive_{c}") for c in ("volume", "pdf", "cdf")],
                       F.lit(True).alias("_a"))
    t = table.select(*[F.col(k).alias(f"t_{k}") for k in keys], F.col("bin").cast("double").alias("t_bin"),
                     *[F.col(c).cast("double").alias(f"table_{c}") for c in ("volume", "pdf", "cdf")],
                     F.lit(True).alias("_t"))
    cond = [F.col(k) == F.col(f"t_{k}") for k in keys] + [F.col("bin").eqNullSafe(F.col("t_bin"))]
    j = a.join(t, cond, "full")

    def diff(c, tol=None):
        x, y = F.col(f"archive_{c}"), F.col(f"table_{c}")
        gap = (x != y) if tol is None else (F.abs(x - y) >= tol)
        return (x.isNull() != y.isNull()) | F.coalesce(gap, F.lit(False))

    differs = F.col("_a").isNull() | F.col("_t").isNull() | diff("volume") | diff("pdf", SHARE_TOLERANCE) | diff(
        "cdf", SHARE_TOLERANCE)
    return j.where(differs).select(
        *[F.coalesce(F.col(k), F.col(f"t_{k}")).alias(k) for k in keys],
        F.when(F.col("_a"), F.col("bin")).otherwise(F.col("t_bin")).alias("bin"),
        "archive_volume", "table_volume", "archive_pdf", "table_pdf", "archive_cdf", "table_cdf")
