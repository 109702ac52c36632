"""The monthly report job: every histogram and time-series metric, stored and exported.

Report families are computed per month (crawl month ``m``; metrics whose id
starts with ``crux`` use the field month ``f`` = the month before, for both
crawl and field inputs, and are stored under ``f``). Each report has a table
of its own, ``reports/<metric>_<kind>``, with one folder for each date. A rerun
replaces exactly the dates it computes. What a run returns never depends on
files that a later run replaces.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.plans import field_reports as FR
from crawlstat.plans import metrics as M
from crawlstat.plans import page_reports as PR
from crawlstat.plans import request_reports as RR
from crawlstat.sources import exports as X
from crawlstat.sources import tables as T
from crawlstat.session import materialize
from crawlstat.sources.storage import Warehouse, default_warehouse

DEFAULT_MONTH = PR.DEFAULT_MONTH

PERCENTILES = ("p10", "p25", "p50", "p75", "p90")
PAGE_HISTOGRAM_FAMILIES = ("weight_histograms", "timing_histograms", "savings_histograms")
PAGE_TIMESERIES_FAMILIES = ("weight_percentiles", "timing_percentiles", "savings_percentiles",
                            "a11y_score_percentiles", "audit_pass_rates", "feature_adoption_rates", "llms_txt_rate",
                            "img_lazy_rate", "root_page_counts")

HISTOGRAM_METRICS = tuple(
    [s.metric for s in M.WEIGHT_HISTOGRAMS + M.TIMING_HISTOGRAMS + M.SAVINGS_HISTOGRAMS] + ["evalJs"]
    + [s[0] for s in FR.SPREAD_HISTOGRAMS] + [s[0] for s in FR.DENSITY_HISTOGRAMS])
TIMESERIES_METRICS = tuple(
    [s.metric for s in M.WEIGHT_PERCENTILES + M.TIMING_PERCENTILES + M.SAVINGS_PERCENTILES + M.A11Y_PERCENTILES]
    + [a[0] for a in M.AUDITS] + [f[0] for f in M.FEATURES] + ["llmsTxt", "imgLazy", "numUrls", "pctHttps", "h2",
                                                                 "h3"]
    + [s[0] for s in FR.ORIGIN_SHARES] + ["cruxPassesCWV"])

VALUE_COLUMNS: dict[str, tuple[str, ...]] = {}
VALUE_COLUMNS.update({m: PERCENTILES for m in TIMESERIES_METRICS[:29]})
VALUE_COLUMNS.update({a[0]: ("percent",) for a in M.AUDITS})
VALUE_COLUMNS.update({f[0]: ("num_urls", "percent") for f in M.FEATURES})
VALUE_COLUMNS.update({m: ("percent",) for m in ("llmsTxt", "imgLazy", "pctHttps", "h2", "h3", "cruxPassesCWV")})
VALUE_COLUMNS.update({s[0]: ("percent",) for s in FR.ORIGIN_SHARES})
VALUE_COLUMNS["numUrls"] = ("urls",)

#: Times that stored reports are read before giving up, if other runs keep replacing them.
READS = 10

HISTOGRAM_SCHEMA = ("client", "lens", "bin", "volume", "pdf", "cdf", "metric", "date")
TIMESERIES_SCHEMA = ("client", "lens", *X.TIMESERIES_VALUES, "metric", "date")


def report_month(metric: str, month) -> dt.date:
    """The date a metric of crawl month ``month`` is stored under."""
    return T.previous_month(month) if metric.startswith("crux") else T.as_date(month)


def _normal_histogram(df: DataFrame) -> DataFrame:
    return df.select("client", "lens", F.col("bin").cast("double").alias("bin"),
                     F.col("volume").cast("double").alias("volume"), "pdf", "cdf", "metric", "date")


def _normal_timeseries(df: DataFrame) -> DataFrame:
    cols = []
    for c in X.TIMESERIES_VALUES:
        kind = "bigint" if c in ("num_urls", "urls") else "double"
        cols.append((F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c))
    return df.select("client", "lens", *cols, "metric", "date")


def month_reports(spark: SparkSession, data_dir: str, month) -> tuple[DataFrame, DataFrame]:
    """(histograms, time series) of every metric for the crawl month(s) ``month``.

    The page families share one narrow per-page value table, computed once
    and materialised; request and field families read their own inputs.
    Crux metrics use the month before each crawl month.
    """
    months = T.as_months(month)
    field_months = [T.previous_month(m) for m in months]
    page = PR.report_families(spark, data_dir, months, PR.PAGE_FAMILIES, materialize=materialize)
    # The lens tables are read by two request and four field families each.
    request_lenses = materialize(RR.page_key_lenses(T.read(spark, data_dir, T.STAGING_PAGES), months))
    field_lenses = materialize(FR.root_page_lenses(spark, data_dir, field_months))
    hist = [page[n] for n in PAGE_HISTOGRAM_FAMILIES] + [
        RR.eval_js_histogram(spark, data_dir, months, lenses=request_lenses),
        FR.field_spread_histograms(spark, data_dir, field_months, lenses=field_lenses),
        FR.field_density_histograms(spark, data_dir, field_months, lenses=field_lenses),
    ]
    ts = [page[n] for n in PAGE_TIMESERIES_FAMILIES] + [
        RR.request_rates(spark, data_dir, months, lenses=request_lenses),
        FR.field_origin_shares(spark, data_dir, field_months, lenses=field_lenses),
        FR.field_cwv_pass_rate(spark, data_dir, field_months, lenses=field_lenses),
    ]
    return _union([_normal_histogram(h) for h in hist]), _union([_normal_timeseries(t) for t in ts])


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_table(metric: str, kind: str) -> str:
    return f"reports/{metric}_{kind}"


class ReportRun(NamedTuple):
    """Materialised reports of the run's months and the number of rows of each; independent of the stored tables."""

    histograms: DataFrame
    timeseries: DataFrame
    rows: list[tuple[dt.date, dt.date, str, str, int]]  # crawl month, stored date, metric, kind, rows

    def summary(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, "run_month date, date date, metric string, kind string, rows bigint")


def store_reports(spark: SparkSession, data_dir: str, month, warehouse: Warehouse | None = None) -> ReportRun:
    """Compute every report of the crawl month(s) and replace each month's date in the report's own table.

    A report that has no rows this time gets an empty date, so none of an earlier run stay. Metric and
    date are also kept inside the files, so that many tables can be read at once.
    """
    wh = warehouse or Warehouse(default_warehouse(spark))
    months = T.as_months(month)
    reports = dict(zip(("histogram", "timeseries"), map(materialize, month_reports(spark, data_dir, months))))
    counts = {(r["metric"], r["date"], kind): r["count"]
              for kind, df in reports.items() for r in df.groupBy("metric", "date").count().collect()}
    rows = [(T.as_date(m), report_month(x, m), x, kind, counts.get((x, report_month(x, m), kind), 0))
            for m in months for kind, metrics in (("histogram", HISTOGRAM_METRICS), ("timeseries", TIMESERIES_METRICS))
            for x in metrics]

    def write(row) -> None:
        _run, date, metric, kind, _n = row
        own = reports[kind].where((F.col("metric") == metric) & (F.col("date") == F.lit(date)))
        wh.replace_file(own, report_table(metric, kind), date)

    # Small writes that mostly wait for the file system.
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(write, rows))
    return ReportRun(reports["histogram"], reports["timeseries"], rows)


def stored_reports(spark: SparkSession, warehouse: Warehouse, kind: str, schema, where=None) -> DataFrame:
    """Stored rows of one kind of report, over all metrics, as they are now.

    Another run may replace files between their listing and their reading; they are then listed anew.
    """
    metrics = HISTOGRAM_METRICS if kind == "histogram" else TIMESERIES_METRICS
    paths = [warehouse.path(t) for m in metrics if warehouse.exists(spark, t := report_table(m, kind))]
    for left in reversed(range(READS)):
        # The option is new each time, or Spark could answer with rows that it cached for an earlier read of these folders.
        reader = spark.read.schema(schema).option("recursiveFileLookup", "true").option("read", uuid.uuid4().hex)
        rows = reader.parquet(*paths)
        rows = rows if where is None else rows.where(where)
        try:
            rows = materialize(rows)
            rows.count()  # a persisted frame is only read now
            return rows
        except Exception as e:
            if not left or not any(x in str(e) for x in ("FAILED_READ_FILE", "CANNOT_READ_FILE_FOOTER", "FileNotFoundException")):
                raise
            rows.unpersist()


def export_reports(spark: SparkSession, run: ReportRun, warehouse: Warehouse | None = None, root: str | None = None):
    """Write the run's histogram files and whole time-series files; returns both as (path, body).

    Dates outside the run come from the stored tables.
    """
    wh = warehouse or Warehouse(default_warehouse(spark))
    root = root or X.default_export_root(spark)
    own = sorted({row[1] for row in run.rows if row[3] == "timeseries"})
    ran = {(row[2], row[1]) for row in run.rows if row[3] == "timeseries"}
    # Field metrics are stored a month earlier than the others, so a date can be new for some only.
    fresh = F.lit(False)
    for date in own:
        fresh = fresh | ((F.col("date") == F.lit(date)) & F.col("metric").isin(*(m for m, d in ran if d == date)))
    series = run.timeseries.unionByName(stored_reports(spark, wh, "timeseries", run.timeseries.schema, ~fresh))
    documents = materialize(X.histogram_documents(run.histograms)), materialize(X.timeseries_documents(series, VALUE_COLUMNS))
    for part in documents:
        X.write_documents(part, root)
    return documents


def monthly_report_run(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH,
                       warehouse: Warehouse | None = None) -> DataFrame:
    """Compute, store and export every report metric of a crawl month; one row per metric and kind."""
    run = store_reports(spark, data_dir, month, warehouse)
    export_reports(spark, run, warehouse)
    return run.summary(spark).select("metric", "kind", "rows")


def month_range(start, end) -> list[dt.date]:
    start, end = T.as_date(start), T.as_date(end)
    if start > end:
        raise ValueError(f"start {start} is after end {end}")
    months, d = [], start.replace(day=1)
    while d <= end:
        months.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return months


def backfill_reports(spark: SparkSession, data_dir: str, start=dt.date(2025, 4, 1), end=dt.date(2025, 6, 1),
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Recompute and store every metric for each month in [start, end]; rows per month, metric and kind.

    All months are computed in one job with the date as a grouping key. Each
    month's date is replaced in every report's table, so a rerun rewrites the
    same rows; dates outside the range are untouched.
    """
    run = store_reports(spark, data_dir, month_range(start, end), warehouse)
    return run.summary(spark).select(F.col("run_month").alias("date"), "metric", "kind", "rows")


def timeseries_values(timeseries: DataFrame) -> DataFrame:
    """Time series in long form: metric, lens, client, date, name, value."""
    metrics: dict[tuple[str, ...], list[str]] = {}
    for metric, cols in VALUE_COLUMNS.items():
        metrics.setdefault(cols, []).append(metric)
    return _union([
        timeseries.where(F.col("metric").isin(*names)).select("metric", "lens", "client", "date", F.inline(F.array(*[
            F.named_struct(F.lit("name"), F.lit(c), F.lit("value"), F.col(c).cast("double")) for c in cols])))
        for cols, names in metrics.items()])


def export_histogram_documents(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH,
                               warehouse: Warehouse | None = None) -> DataFrame:
    """Run the month's reports and return the histogram files written (path, body)."""
    return export_reports(spark, store_reports(spark, data_dir, month, warehouse), warehouse)[0]


def export_timeseries_documents(spark: SparkSession, data_dir: str, start=dt.date(2025, 4, 1),
                                end=dt.date(2025, 6, 1), warehouse: Warehouse | None = None) -> DataFrame:
    """Backfill the range and return the whole-history time-series files written (path, body)."""
    return export_reports(spark, store_reports(spark, data_dir, month_range(start, end), warehouse), warehouse)[1]


# Reference SQL (DuckDB, tables as views under their names): rows each metric stores for a crawl
# month, built from the reference SQL of every family. The family statements are written for crawl
# month 2025-06-01 (field month 2025-05-01); other months substitute their dates.
_HISTOGRAM_FAMILY_SQL = (PR.WEIGHT_HISTOGRAMS_SQL, PR.TIMING_HISTOGRAMS_SQL, PR.SAVINGS_HISTOGRAMS_SQL,
                         RR.EVAL_JS_HISTOGRAM_SQL, FR.FIELD_SPREAD_HISTOGRAMS_SQL, FR.FIELD_DENSITY_HISTOGRAMS_SQL)
_TIMESERIES_FAMILY_SQL = (PR.WEIGHT_PERCENTILES_SQL, PR.TIMING_PERCENTILES_SQL, PR.SAVINGS_PERCENTILES_SQL,
                          PR.A11Y_SCORE_PERCENTILES_SQL, PR.AUDIT_PASS_RATES_SQL, PR.FEATURE_ADOPTION_RATES_SQL,
                          PR.LLMS_TXT_RATE_SQL, PR.IMG_LAZY_RATE_SQL, PR.ROOT_PAGE_COUNTS_SQL,
                          RR.HTTPS_REQUEST_RATE_SQL, RR.H2_REQUEST_RATE_SQL, RR.H3_REQUEST_RATE_SQL,
                          FR.FIELD_ORIGIN_SHARES_SQL, FR.FIELD_CWV_PASS_RATE_SQL)


def _for_month(sql: str, month: dt.date) -> str:
    f = T.previous_month(month)
    marked = sql.replace("2025-05-01", "<field-month>").replace("202505", "<field-yyyymm>")
    return (marked.replace("2025-06-01", month.isoformat()).replace("<field-month>", f.isoformat())
            .replace("<field-yyyymm>", str(T.yyyymm(f))))


def _stored_rows_sql(month: dt.date) -> str:
    parts = [f"SELECT metric, 'histogram' AS kind, count(*) AS n FROM (\n{_for_month(s, month)}\n) GROUP BY metric"
             for s in _HISTOGRAM_FAMILY_SQL]
    parts += [f"SELECT metric, 'timeseries' AS kind, count(*) AS n FROM (\n{_for_month(s, month)}\n) GROUP BY metric"
              for s in _TIMESERIES_FAMILY_SQL]
    expected = ", ".join([f"('{m}', 'histogram')" for m in HISTOGRAM_METRICS]
                         + [f"('{m}', 'timeseries')" for m in TIMESERIES_METRICS])
    return (f"SELECT DATE '{month.isoformat()}' AS date, e.metric, e.kind, coalesce(c.n, 0) AS rows\n"
            f"FROM (VALUES {expected}) AS e(metric, kind)\n"
            "LEFT JOIN (\n" + "\nUNION ALL\n".join(parts) + "\n) AS c USING (metric, kind)")


MONTHLY_REPORT_RUN_SQL = "SELECT metric, kind, rows FROM (\n" + _stored_rows_sql(DEFAULT_MONTH) + "\n)"

BACKFILL_REPORTS_SQL = "\nUNION ALL\n".join(
    _stored_rows_sql(m) for m in (dt.date(2025, 4, 1), dt.date(2025, 5, 1), dt.date(2025, 6, 1)))
