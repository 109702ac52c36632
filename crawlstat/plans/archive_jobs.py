"""Jobs over the archive of exported report files: import, audit and checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.operators import quality as Q
from crawlstat.plans import metrics as M
from crawlstat.plans import reports as R
from crawlstat.session import materialize
from crawlstat.sources import archive as AR
from crawlstat.sources import exports as X
from crawlstat.sources import tables as T
from crawlstat.sources.storage import Warehouse, default_warehouse

AUDIT_START, AUDIT_END = dt.date(2016, 1, 1), dt.date(2025, 6, 1)
RECONCILE_START, RECONCILE_END = dt.date(2025, 4, 1), dt.date(2025, 6, 1)

# Histograms that keep a null bin and so count every page.
PAGE_COUNT_HISTOGRAMS = tuple(s.metric for s in M.WEIGHT_HISTOGRAMS)


def _archive(spark, data_dir) -> DataFrame:
    return T.read(spark, data_dir, T.REPORT_ARCHIVE)


def import_histogram_archive(spark: SparkSession, data_dir: str, paths=None) -> DataFrame:
    """Archived histogram files as one long table (lens, date and metric from the path)."""
    return AR.import_histograms(_archive(spark, data_dir), paths=paths)


# Imported histograms, apart from recomputed reports: one folder for each metric, date and lens.
IMPORTED_HISTOGRAM_TABLE = "reports/histogram_archive"


def load_histogram_archive(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                           force: bool = False, paths=None) -> DataFrame:
    """Import archived histograms into their stored table; returns the imported rows.

    A metric whose table already holds rows is skipped unless ``force``.
    ``paths`` names files to retry after failures: they are always loaded,
    and only their own metric, date and lens are replaced.
    """
    wh = warehouse or Warehouse(default_warehouse(spark))
    rows = AR.import_histograms(_archive(spark, data_dir), paths=paths)
    if not force and paths is None and wh.exists(spark, IMPORTED_HISTOGRAM_TABLE):
        filled = [r[0] for r in wh.read(spark, IMPORTED_HISTOGRAM_TABLE).select("metric").distinct().collect()]
        rows = rows.where(~F.col("metric").isin(*filled)) if filled else rows
    rows.select("client", "bin", "volume", "pdf", "cdf", "metric", "date", "lens").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("metric", "date", "lens").parquet(
        wh.path(IMPORTED_HISTOGRAM_TABLE))
    return rows


def import_timeseries_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived whole-history time-series files as one long table of named values."""
    return AR.import_timeseries(_archive(spark, data_dir))


# Table of imported whole-history time series, one folder per metric.
IMPORTED_TIMESERIES_TABLE = "reports/timeseries_archive"
# Table of published histories, one folder per metric.
HISTORY_TABLE = "reports/timeseries_history"


def load_timeseries_archive(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                            metrics=None) -> DataFrame:
    """Import archived time series, replacing each imported metric's table in full.

    Every metric present in the archive (or in ``metrics``) is rewritten as a
    whole; metrics not imported this time keep their tables.
    """
    wh = warehouse or Warehouse(default_warehouse(spark))
    rows = AR.import_timeseries(_archive(spark, data_dir), metrics)
    rows.select("client", "date", "lens", "name", "value", "metric").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("metric").parquet(wh.path(IMPORTED_TIMESERIES_TABLE))
    return rows


def crawl_calendar(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Expected crawl dates in a range (defaults: the archive's first and last date folders)."""
    return AR.crawl_calendar(spark, _archive(spark, data_dir), start, end)


def audit_archive_files(spark: SparkSession, data_dir: str, start=AUDIT_START, end=AUDIT_END) -> DataFrame:
    """Every expected histogram file with status loaded, missing or corrupt."""
    return AR.audit_archive_files(spark, _archive(spark, data_dir), start, end)


def check_quantile_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived percentile rows whose quantiles are out of order."""
    return AR.quantile_order_violations(AR.import_timeseries_elements(_archive(spark, data_dir)))


def check_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived histograms whose cdf falls or does not end at one."""
    return Q.check_cdf(AR.import_histograms(_archive(spark, data_dir)))


def find_report_date_gaps(spark: SparkSession, data_dir: str, known_gaps=()) -> DataFrame:
    """Expected crawl dates missing from each archived time series, except documented gaps."""
    ts = AR.import_timeseries(_archive(spark, data_dir))
    gaps = None
    if known_gaps:
        gaps = spark.createDataFrame([(m, T.as_date(d)) for m, d in known_gaps], "metric string, date date")
    return Q.find_date_gaps(ts, AR.calendar_dates, gaps)


def check_histogram_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived page-weight histogram volumes against the archived page counts."""
    archive = _archive(spark, data_dir)
    return Q.check_histogram_volumes(AR.import_histograms(archive), AR.import_timeseries(archive),
                                     PAGE_COUNT_HISTOGRAMS)


def _in_range(df: DataFrame, start, end) -> DataFrame:
    return df.where((F.col("date") >= F.lit(T.as_date(start))) & (F.col("date") <= F.lit(T.as_date(end))))


def reconcile_timeseries(spark: SparkSession, data_dir: str, start=RECONCILE_START, end=RECONCILE_END,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Archived time-series values against those that a backfill of the range stores, value by value."""
    run = R.store_reports(spark, data_dir, R.month_range(start, end), warehouse)
    archive = _in_range(AR.import_timeseries(_archive(spark, data_dir)), start, end)
    return Q.reconcile_timeseries(archive, R.timeseries_values(run.timeseries))


def reconcile_histograms(spark: SparkSession, data_dir: str, start=RECONCILE_START, end=RECONCILE_END,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Archived histograms against those that a backfill of the range stores, bin by bin."""
    run = R.store_reports(spark, data_dir, R.month_range(start, end), warehouse)
    archive = _in_range(AR.import_histograms(_archive(spark, data_dir)), start, end)
    return Q.reconcile_histograms(archive, run.histograms)


def merged_history(archive: DataFrame, recomputed: DataFrame, months) -> DataFrame:
    """Archived and recomputed time-series values as one history: metric, lens, client, date, name, value, source.

    On the dates that a metric was recomputed for, no archived value of it stays, also where the new run has none.
    """
    known = archive.sparkSession.createDataFrame(
        [(m, R.report_month(m, month)) for m in R.TIMESERIES_METRICS for month in months], "metric string, date date")
    columns = ("metric", "lens", "client", "date", "name", "value")
    kept = archive.join(F.broadcast(known), ["metric", "date"], "left_anti").select(*columns, F.lit("archive").alias("source"))
    return kept.unionAll(recomputed.select(*columns, F.lit("recomputed").alias("source")))


def publish_report_history(spark: SparkSession, data_dir: str, start=dt.date(2025, 4, 1), end=dt.date(2025, 6, 1),
                           warehouse: Warehouse | None = None, root: str | None = None) -> DataFrame:
    """Publish one history per metric: the archived time series with the months from ``start`` to ``end`` recomputed.

    Each metric's history is stored and written as one file per lens. A rerun over the same months changes
    no other date.
    """
    months = R.month_range(start, end)
    wh = warehouse or Warehouse(default_warehouse(spark))
    run = R.store_reports(spark, data_dir, months, wh)
    history = materialize(merged_history(AR.import_timeseries(_archive(spark, data_dir)), R.timeseries_values(run.timeseries), months))
    history.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("metric").parquet(wh.path(HISTORY_TABLE))
    X.write_documents(X.history_documents(history), root or X.default_export_root(spark))
    return history


# Reference SQL (DuckDB, tables as views under their names) of the archive jobs.

def _archive_num_sql(doc: str, key: str) -> str:
    """SQL for a JSON number or numeric text at ``key`` of an element."""
    path = f"$.{key}"
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract({doc}, '{path}') AS DOUBLE) "
            f"WHEN json_type({doc}, '{path}') = 'VARCHAR' "
            f"THEN TRY_CAST(json_extract_string({doc}, '{path}') AS DOUBLE) END")


_HISTOGRAM_PATH_SQL = r"'^reports/(?:([^/]+)/)?([0-9]{4}_[0-9]{2}_[0-9]{2})/([^/]+)\.json$'"
_INTEGER_METRICS_SQL = ", ".join(f"'{m}'" for m in AR.INTEGER_HISTOGRAMS)

_HISTOGRAM_ROWS_SQL = f"""
WITH files AS (
  SELECT body,
    CASE WHEN regexp_extract(path, {_HISTOGRAM_PATH_SQL}, 1) = '' THEN 'all'
         ELSE regexp_extract(path, {_HISTOGRAM_PATH_SQL}, 1) END AS lens,
    CAST(try_strptime(regexp_extract(path, {_HISTOGRAM_PATH_SQL}, 2), '%Y_%m_%d') AS DATE) AS date,
    regexp_extract(path, {_HISTOGRAM_PATH_SQL}, 3) AS metric
  FROM report_archive WHERE regexp_matches(path, {_HISTOGRAM_PATH_SQL})
), elems AS (
  SELECT lens, date, metric, unnest(CAST(TRY_CAST(body AS JSON) AS JSON[])) AS e FROM files
  WHERE date IS NOT NULL AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
), hist AS (
  SELECT json_extract_string(e, '$.client') AS client, date, metric, lens,
    CASE WHEN metric IN ({_INTEGER_METRICS_SQL}) THEN floor({_archive_num_sql('e', 'volume')} + 0.5)
         ELSE {_archive_num_sql('e', 'volume')} END AS volume,
    CASE WHEN metric IN ({_INTEGER_METRICS_SQL}) THEN floor({_archive_num_sql('e', 'bin')} + 0.5)
         ELSE {_archive_num_sql('e', 'bin')} END AS bin,
    {_archive_num_sql('e', 'pdf')} AS pdf, {_archive_num_sql('e', 'cdf')} AS cdf
  FROM elems
)
"""

IMPORT_HISTOGRAM_ARCHIVE_SQL = _HISTOGRAM_ROWS_SQL + """
SELECT * FROM hist
"""

_TIMESERIES_PATH_SQL = r"'^reports/(?:([^/]+)/)?([^/]+)\.json$'"

_TIMESERIES_ELEMENTS_SQL = f"""
WITH files AS (
  SELECT body,
    CASE WHEN regexp_extract(path, {_TIMESERIES_PATH_SQL}, 1) = '' THEN 'all'
         ELSE regexp_extract(path, {_TIMESERIES_PATH_SQL}, 1) END AS lens,
    regexp_extract(path, {_TIMESERIES_PATH_SQL}, 2) AS metric
  FROM report_archive
  WHERE regexp_matches(path, {_TIMESERIES_PATH_SQL})
    AND NOT regexp_matches(regexp_extract(path, {_TIMESERIES_PATH_SQL}, 1), '^[0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}}$')
), elems AS (
  SELECT metric, lens, unnest(CAST(TRY_CAST(body AS JSON) AS JSON[])) AS e FROM files
  WHERE json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
), dated AS (
  SELECT metric, lens, e, json_extract_string(e, '$.client') AS client,
    CAST(try_strptime(json_extract_string(e, '$.date'), '%Y_%m_%d') AS DATE) AS date
  FROM elems
)
"""

IMPORT_TIMESERIES_ARCHIVE_SQL = _TIMESERIES_ELEMENTS_SQL + """
, named AS (
  SELECT client, date, metric, lens, e, unnest(json_keys(e)) AS name FROM dated WHERE json_type(e) = 'OBJECT'
)
SELECT client, date, metric, lens, name,
  CASE WHEN json_type(e, '$."' || name || '"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN TRY_CAST(json_extract(e, '$."' || name || '"') AS DOUBLE)
       WHEN json_type(e, '$."' || name || '"') = 'VARCHAR'
       THEN TRY_CAST(json_extract_string(e, '$."' || name || '"') AS DOUBLE) END AS value
FROM named WHERE name NOT IN ('client', 'date', 'timestamp')
"""

CRAWL_CALENDAR_SQL = """
WITH parts AS (
  SELECT unnest(string_split(path, '/')) AS part FROM report_archive
), folders AS (
  SELECT CAST(try_strptime(part, '%Y_%m_%d') AS DATE) AS d FROM parts
  WHERE regexp_matches(part, '^[0-9]{4}_[0-9]{2}_[0-9]{2}$')
), bounds AS (
  SELECT min(d) AS lo, max(d) AS hi FROM folders WHERE d IS NOT NULL
), months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS DATE) AS m,
    lo, hi
  FROM bounds WHERE lo IS NOT NULL
), candidates AS (
  SELECT m AS date, lo, hi FROM months
  UNION ALL SELECT CAST(m + INTERVAL 14 DAY AS DATE), lo, hi FROM months WHERE year(m) <= 2018
)
SELECT date FROM candidates WHERE date BETWEEN lo AND hi
"""

_HISTOGRAM_METRICS_SQL = ", ".join(f"('{m}')" for m in AR.HISTOGRAM_METRICS)

AUDIT_ARCHIVE_FILES_SQL = f"""
WITH months AS (
  SELECT CAST(unnest(generate_series(DATE '2016-01-01', DATE '2025-06-01', INTERVAL 1 MONTH)) AS DATE) AS m
), dates AS (
  SELECT m AS date FROM months UNION ALL SELECT CAST(m + INTERVAL 14 DAY AS DATE) FROM months WHERE year(m) <= 2018
), lenses(lens) AS (
  VALUES ('all'), ('top1k'), ('top10k'), ('top100k'), ('top1m'), ('drupal'), ('magento'), ('wordpress')
), metrics(metric) AS (
  VALUES {_HISTOGRAM_METRICS_SQL}
), expected AS (
  SELECT 'reports/' || CASE WHEN lens = 'all' THEN '' ELSE lens || '/' END || strftime(date, '%Y_%m_%d') || '/'
      || metric || '.json' AS path, metric, lens, date
  FROM dates, lenses, metrics
  WHERE date BETWEEN DATE '2016-01-01' AND DATE '2025-06-01'
)
SELECT x.path, x.metric, x.lens, x.date,
  CASE WHEN a.path IS NULL THEN 'missing'
       WHEN json_type(TRY_CAST(a.body AS JSON)) = 'ARRAY' THEN 'loaded' ELSE 'corrupt' END AS status
FROM expected x LEFT JOIN report_archive a USING (path)
"""

CHECK_QUANTILE_ORDER_SQL = _TIMESERIES_ELEMENTS_SQL + f"""
, vals AS (
  SELECT metric, lens, client, date,
    {_archive_num_sql('e', 'p10')} AS p10, {_archive_num_sql('e', 'p25')} AS p25,
    {_archive_num_sql('e', 'p50')} AS p50, {_archive_num_sql('e', 'p75')} AS p75,
    {_archive_num_sql('e', 'p90')} AS p90
  FROM dated
  WHERE json_type(e) = 'OBJECT' AND len(list_filter(json_keys(e), lambda k: k IN ('p10', 'p25', 'p50', 'p75', 'p90'))) > 0
)
SELECT * FROM vals
WHERE coalesce(p10 > p25, false) OR coalesce(p10 > p50, false) OR coalesce(p10 > p75, false)
   OR coalesce(p10 > p90, false) OR coalesce(p25 > p50, false) OR coalesce(p25 > p75, false)
   OR coalesce(p25 > p90, false) OR coalesce(p50 > p75, false) OR coalesce(p50 > p90, false)
   OR coalesce(p75 > p90, false)
"""

CHECK_CDF_SQL = _HISTOGRAM_ROWS_SQL + """
, per_bin AS (
  SELECT metric, lens, date, client, bin, max(cdf) AS max_cdf, min(cdf) AS min_cdf
  FROM hist WHERE cdf IS NOT NULL GROUP BY ALL
), ordered AS (
  SELECT *,
    max(max_cdf) OVER (PARTITION BY metric, lens, date, client ORDER BY bin ASC NULLS FIRST
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
    row_number() OVER (PARTITION BY metric, lens, date, client ORDER BY bin DESC NULLS LAST) AS rn_desc
  FROM per_bin
), groups AS (
  SELECT metric, lens, date, client, bool_or(coalesce(prev_max - min_cdf > 1e-9, false)) AS falls,
    max(max_cdf) FILTER (WHERE rn_desc = 1) AS last_cdf
  FROM ordered GROUP BY ALL
)
SELECT * FROM groups WHERE falls OR abs(last_cdf - 1) > 1e-9
"""

FIND_REPORT_DATE_GAPS_SQL = """
WITH ts AS (
""" + IMPORT_TIMESERIES_ARCHIVE_SQL + """
), present AS (
  SELECT DISTINCT metric, lens, client, date FROM ts WHERE date IS NOT NULL
), spans AS (
  SELECT metric, lens, client, min(date) AS lo, max(date) AS hi FROM present GROUP BY ALL
), months AS (
  SELECT metric, lens, client, lo, hi,
    CAST(unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM spans
), candidates AS (
  SELECT metric, lens, client, lo, hi, m AS date FROM months
  UNION ALL SELECT metric, lens, client, lo, hi, CAST(m + INTERVAL 14 DAY AS DATE) FROM months WHERE year(m) <= 2018
)
SELECT metric, lens, client, date FROM candidates WHERE date BETWEEN lo AND hi
EXCEPT
SELECT metric, lens, client, date FROM present
"""

CHECK_HISTOGRAM_VOLUMES_SQL = _HISTOGRAM_ROWS_SQL + """
, totals AS (
  SELECT metric, lens, date, client, sum(volume) AS volume_total FROM hist
  WHERE metric IN ('bytesCss', 'bytesHtml', 'bytesOther', 'bytesFont', 'bytesImg', 'bytesJs', 'bytesTotal',
                   'bytesVideo', 'reqCss', 'reqFont', 'reqHtml', 'reqImg', 'reqJs', 'reqOther', 'reqTotal', 'reqVideo')
  GROUP BY ALL
), ts AS (
""" + IMPORT_TIMESERIES_ARCHIVE_SQL + """
), urls AS (
  SELECT lens, date, client, max(value) AS num_urls FROM ts WHERE metric = 'numUrls' AND name = 'urls' GROUP BY ALL
)
SELECT t.metric, t.lens, t.date, t.client, t.volume_total, u.num_urls
FROM totals t LEFT JOIN urls u ON t.lens IS NOT DISTINCT FROM u.lens AND t.date IS NOT DISTINCT FROM u.date
  AND t.client IS NOT DISTINCT FROM u.client
WHERE u.num_urls IS NULL OR abs(t.volume_total - u.num_urls) > 0.5
"""

_RECONCILE_MONTHS = (dt.date(2025, 4, 1), dt.date(2025, 5, 1), dt.date(2025, 6, 1))


def _family_values_sql(sql: str, columns: tuple[str, ...]) -> str:
    """Long (metric, lens, client, date, name, value) rows of one time-series family statement."""
    cast = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in columns)
    return (f"SELECT metric, lens, client, date, name, value FROM (\n"
            f"  SELECT metric, lens, client, date, {cast} FROM (\n{sql}\n  )\n"
            f") UNPIVOT INCLUDE NULLS (value FOR name IN ({', '.join(columns)}))")


_PERCENTILE_COLUMNS = ("p10", "p25", "p50", "p75", "p90")
_TIMESERIES_VALUE_COLUMNS = (
    (R._TIMESERIES_FAMILY_SQL[0], _PERCENTILE_COLUMNS), (R._TIMESERIES_FAMILY_SQL[1], _PERCENTILE_COLUMNS),
    (R._TIMESERIES_FAMILY_SQL[2], _PERCENTILE_COLUMNS), (R._TIMESERIES_FAMILY_SQL[3], _PERCENTILE_COLUMNS),
    (R._TIMESERIES_FAMILY_SQL[4], ("percent",)), (R._TIMESERIES_FAMILY_SQL[5], ("num_urls", "percent")),
    (R._TIMESERIES_FAMILY_SQL[6], ("percent",)), (R._TIMESERIES_FAMILY_SQL[7], ("percent",)),
    (R._TIMESERIES_FAMILY_SQL[8], ("urls",)), (R._TIMESERIES_FAMILY_SQL[9], ("percent",)),
    (R._TIMESERIES_FAMILY_SQL[10], ("percent",)), (R._TIMESERIES_FAMILY_SQL[11], ("percent",)),
    (R._TIMESERIES_FAMILY_SQL[12], ("percent",)), (R._TIMESERIES_FAMILY_SQL[13], ("percent",)),
)

RECONCILE_TIMESERIES_SQL = """
WITH archived AS (
""" + IMPORT_TIMESERIES_ARCHIVE_SQL + """
), archive_side AS (
  SELECT metric, lens, client, date, name, value FROM archived
  WHERE date BETWEEN DATE '2025-04-01' AND DATE '2025-06-01'
), table_side AS (
  SELECT * FROM (
""" + "\n  UNION ALL\n".join(
    _family_values_sql(R._for_month(sql, m), cols) for m in _RECONCILE_MONTHS
    for sql, cols in _TIMESERIES_VALUE_COLUMNS) + """
  )
)
SELECT coalesce(a.metric, t.metric) AS metric, coalesce(a.lens, t.lens) AS lens,
  coalesce(a.client, t.client) AS client, coalesce(a.date, t.date) AS date, coalesce(a.name, t.name) AS name,
  a.value AS archive_value, t.value AS table_value
FROM archive_side a FULL JOIN table_side t
  ON a.metric = t.metric AND a.lens = t.lens AND a.client = t.client AND a.date = t.date AND a.name = t.name
WHERE a.metric IS NULL OR t.metric IS NULL OR (a.value IS NULL) <> (t.value IS NULL)
   OR abs(a.value - t.value) >= 0.001
"""

RECONCILE_HISTOGRAMS_SQL = _HISTOGRAM_ROWS_SQL + """
, archive_side AS (
  SELECT * FROM hist WHERE date BETWEEN DATE '2025-04-01' AND DATE '2025-06-01'
), table_side AS (
  SELECT metric, lens, date, client, CAST(bin AS DOUBLE) AS bin, CAST(volume AS DOUBLE) AS volume, pdf, cdf FROM (
""" + "\n  UNION ALL\n".join(
    f"SELECT metric, lens, date, client, CAST(bin AS DOUBLE) AS bin, CAST(volume AS DOUBLE) AS volume, pdf, cdf "
    f"FROM (\n{R._for_month(sql, m)}\n)" for m in _RECONCILE_MONTHS for sql in R._HISTOGRAM_FAMILY_SQL) + """
  )
)
SELECT coalesce(a.metric, t.metric) AS metric, coalesce(a.lens, t.lens) AS lens, coalesce(a.date, t.date) AS date,
  coalesce(a.client, t.client) AS client, CASE WHEN a.metric IS NOT NULL THEN a.bin ELSE t.bin END AS bin,
  a.volume AS archive_volume, t.volume AS table_volume, a.pdf AS archive_pdf, t.pdf AS table_pdf,
  a.cdf AS archive_cdf, t.cdf AS table_cdf
FROM archive_side a FULL JOIN table_side t
  ON a.metric = t.metric AND a.lens = t.lens AND a.date = t.date AND a.client = t.client
  AND a.bin IS NOT DISTINCT FROM t.bin
WHERE a.metric IS NULL OR t.metric IS NULL
   OR (a.volume IS NULL) <> (t.volume IS NULL) OR coalesce(a.volume <> t.volume, false)
   OR (a.pdf IS NULL) <> (t.pdf IS NULL) OR coalesce(abs(a.pdf - t.pdf) >= 0.0001, false)
   OR (a.cdf IS NULL) <> (t.cdf IS NULL) OR coalesce(abs(a.cdf - t.cdf) >= 0.0001, false)
"""
