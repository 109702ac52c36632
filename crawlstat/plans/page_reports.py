"""Lab report metrics of root pages, by client and lens, for one or more crawl months.

Every job reads the staged pages of the crawl dates, keeps root pages of the
two known clients (repeated rows count each time), assigns lenses and
computes one family of metrics from a narrow per-page value table. A job
given several months computes them together, with the date as a grouping
key; ``report_families`` computes several families from one value table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.functions import json as J
from crawlstat.functions.lenses import lens_array
from crawlstat.operators import page_metrics as PM
from crawlstat.operators.documents import LIGHTHOUSE, LIGHTHOUSE_NONEMPTY, OTHER, with_documents
from crawlstat.plans import metrics as M
from crawlstat.sources import tables as T

# Crawl date used when no month is given.
DEFAULT_MONTH = dt.date(2025, 6, 1)

HISTOGRAM_COLUMNS = ("date", "metric", "client", "lens", "bin", "volume", "pdf", "cdf")
PERCENTILE_COLUMNS = ("date", "metric", "client", "lens", "p10", "p25", "p50", "p75", "p90")
RATE_COLUMNS = ("date", "metric", "client", "lens", "percent")


def root_documents(spark: SparkSession, data_dir: str, month) -> DataFrame:
    """Parsed documents and lenses of the root pages of the given crawl month(s)."""
    pages = T.read(spark, data_dir, T.STAGING_PAGES)
    return with_documents(T.root_pages(pages, month))


def page_lenses(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """One row per page row of the month and lens it belongs to."""
    pages = T.crawl_month(T.read(spark, data_dir, T.STAGING_PAGES), month)
    return pages.select("date", "client", "page", "is_root_page", F.explode(lens_array()).alias("lens"))


# Per-page value columns of the rate metrics -------------------------------------------------------

def _audit_passed(score) -> Column:
    t = F.schema_of_variant(score)
    as_double = F.try_variant_get(score, "$", "double")
    as_text = F.try_variant_get(score, "$", "string")
    return F.coalesce(
        (t == "BOOLEAN") & (as_text == "true")
        | (J.is_number_type(t) & (as_double == 1))
        | ((t == "STRING") & as_text.isin("1", "true")),
        F.lit(False),
    )


def audit_rates() -> list[tuple[str, Column, Column]]:
    """(metric, passes, counted) per page for the ten lab audits."""
    named = []
    for metric, audit, unscored_fail in M.AUDITS:
        score = J.value(LIGHTHOUSE, f"$.audits['{audit}'].score")
        present = score.isNotNull() & ~F.is_variant_null(score)
        den = F.col(LIGHTHOUSE_NONEMPTY) if unscored_fail else present
        named.append((metric, _audit_passed(score) & den, den))
    return named


def _feature_matcher(fid: str, name: str):
    def matches(f):
        return F.coalesce(f["id"] == F.lit(fid), F.lit(False)) | F.coalesce(f["feature"] == F.lit(name), F.lit(False))
    return matches


def feature_rates() -> list[tuple[str, Column, Column]]:
    """(metric, counted matches, max(matches, 1)) per page for the fifteen browser features."""
    named = []
    for metric, fid, name, count_all in M.FEATURES:
        matches = F.filter("features", _feature_matcher(fid, name))
        k = F.coalesce(F.size(matches), F.lit(0))
        num = k if count_all else F.coalesce(F.size(F.filter(matches, lambda f: f["id"].isNotNull())), F.lit(0))
        named.append((metric, num, F.greatest(k, F.lit(1))))
    return named


def llms_txt_rates() -> list[tuple[str, Column, Column]]:
    valid = J.boolean(OTHER, "$.llms_txt_validation.valid")
    return [("llmsTxt", F.coalesce(valid, F.lit(False)), F.lit(1))]


def lazy_flag() -> Column:
    """The page has an image whose loading attribute, lower-cased, is exactly 'lazy'."""
    attrs = F.try_variant_get(OTHER, "$['img-loading-attr']", "array<variant>")
    return F.coalesce(
        F.exists(attrs, lambda a: (F.schema_of_variant(a) == "STRING")
                 & (F.lower(F.try_variant_get(a, "$", "string")) == "lazy")),
        F.lit(False),
    )


# Families -----------------------------------------------------------------------------------------

# name -> () -> (histogram specs, percentile specs, rates, extra columns)
_FAMILY_INPUTS = {
    "bytes_total_histogram": lambda: ([s for s in M.WEIGHT_HISTOGRAMS if s.metric == "bytesTotal"], (), (), {}),
    "weight_histograms": lambda: (M.WEIGHT_HISTOGRAMS, (), (), {}),
    "weight_percentiles": lambda: ((), M.WEIGHT_PERCENTILES, (), {}),
    "timing_histograms": lambda: (M.TIMING_HISTOGRAMS, (), (), {}),
    "timing_percentiles": lambda: ((), M.TIMING_PERCENTILES, (), {}),
    "savings_histograms": lambda: (M.SAVINGS_HISTOGRAMS, (), (), {}),
    "savings_percentiles": lambda: ((), M.SAVINGS_PERCENTILES, (), {}),
    "a11y_score_percentiles": lambda: ((), M.A11Y_PERCENTILES, (), {}),
    "audit_pass_rates": lambda: ((), (), audit_rates(), {}),
    "feature_adoption_rates": lambda: ((), (), feature_rates(), {}),
    "llms_txt_rate": lambda: ((), (), llms_txt_rates(), {}),
    "img_lazy_rate": lambda: ((), (), (), {"lazy": lazy_flag()}),
    "root_page_counts": lambda: ((), (), (), {}),
}


def _family_inputs(name: str):
    return _FAMILY_INPUTS[name]()


PAGE_FAMILIES = ("weight_histograms", "weight_percentiles", "timing_histograms", "timing_percentiles",
                 "savings_histograms", "savings_percentiles", "a11y_score_percentiles", "audit_pass_rates",
                 "feature_adoption_rates", "llms_txt_rate", "img_lazy_rate", "root_page_counts")


def family_values(docs: DataFrame, families) -> DataFrame:
    """The narrow per-page value table serving every family in ``families``."""
    hist, pct, rates, extra = {}, {}, {}, {}
    for name in families:
        h, p, r, e = _family_inputs(name)
        hist.update({s.metric: s for s in h})
        pct.update({s.metric: s for s in p})
        rates.update({x[0]: x for x in r})
        extra.update(e)
    return PM.page_values(docs, list(hist.values()), list(pct.values()), list(rates.values()), extra)


def family_frame(values: DataFrame, name: str) -> DataFrame:
    """One family's report rows from a value table that holds its columns."""
    hist, pct, rates, _extra = _family_inputs(name)
    if name == "bytes_total_histogram":
        return PM.histogram_family(values, hist, "bigint").select(*HISTOGRAM_COLUMNS)
    if hist:
        return PM.histogram_family(values, hist).select(*HISTOGRAM_COLUMNS)
    if pct:
        return PM.percentile_family(values, pct).select(*PERCENTILE_COLUMNS)
    if name == "feature_adoption_rates":
        return PM.rate_family(values, [r[0] for r in rates], places=5).select(
            "date", "metric", "client", "lens", "num_urls", "percent")
    if rates:
        return PM.rate_family(values, [r[0] for r in rates]).select(*RATE_COLUMNS)
    if name == "img_lazy_rate":
        return PM.distinct_page_rate(values, "imgLazy", "lazy").select(*RATE_COLUMNS)
    return PM.page_counts(values, "numUrls").select("date", "metric", "client", "lens", "urls")


def report_families(spark: SparkSession, data_dir: str, month, families=PAGE_FAMILIES,
                    materialize=None) -> dict[str, DataFrame]:
    """Several families from one value table; ``materialize`` may persist or write that table first."""
    values = family_values(root_documents(spark, data_dir, month), families)
    if materialize is not None:
        values = materialize(values)
    return {name: family_frame(values, name) for name in families}


def _one(spark, data_dir, month, name) -> DataFrame:
    return family_frame(family_values(root_documents(spark, data_dir, month), [name]), name)


def bytes_total_histogram(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Total page weight in 100 KiB bins, pages without a value in the null bin."""
    return _one(spark, data_dir, month, "bytes_total_histogram")


def weight_histograms(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Histograms of the 16 page byte and request count metrics."""
    return _one(spark, data_dir, month, "weight_histograms")


def weight_percentiles(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Percentiles of the 16 page byte (KiB) and request count metrics over positive values."""
    return _one(spark, data_dir, month, "weight_percentiles")


def timing_histograms(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Histograms of the 8 lab timing metrics."""
    return _one(spark, data_dir, month, "timing_histograms")


def timing_percentiles(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Percentiles of the 8 lab timing metrics."""
    return _one(spark, data_dir, month, "timing_percentiles")


def savings_histograms(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Histograms of the 4 possible byte savings metrics."""
    return _one(spark, data_dir, month, "savings_histograms")


def savings_percentiles(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Percentiles of the 4 possible byte savings metrics, in KiB."""
    return _one(spark, data_dir, month, "savings_percentiles")


def a11y_score_percentiles(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Percentiles of the accessibility score of pages with a lab report."""
    return _one(spark, data_dir, month, "a11y_score_percentiles")


def audit_pass_rates(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Share of pages passing each of ten lab audits."""
    return _one(spark, data_dir, month, "audit_pass_rates")


def feature_adoption_rates(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Adoption of fifteen browser features: match counts and percent (5 places)."""
    return _one(spark, data_dir, month, "feature_adoption_rates")


def llms_txt_rate(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Percent of pages whose site publishes a valid llms.txt file."""
    return _one(spark, data_dir, month, "llms_txt_rate")


def img_lazy_rate(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Percent of distinct pages with at least one lazily loaded image."""
    return _one(spark, data_dir, month, "img_lazy_rate")


def root_page_counts(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Number of root page rows per client and lens."""
    return _one(spark, data_dir, month, "root_page_counts")


# Reference SQL (DuckDB, tables as views under their names) stating what the
# default-month queries return; the tests compare the jobs with it.

_LENSED_ROOT_PAGES_SQL = """
WITH roots AS (
  SELECT * FROM staging_pages
  WHERE date = DATE '2025-06-01' AND client IN ('desktop', 'mobile') AND is_root_page
), techs AS (
  SELECT *, coalesce(list_transform(technologies, lambda t: t.technology), []) AS names FROM roots
), lensed AS (
  SELECT *, 'all' AS lens FROM techs
  UNION ALL SELECT *, 'top1k' FROM techs WHERE rank <= 1000
  UNION ALL SELECT *, 'top10k' FROM techs WHERE rank <= 10000
  UNION ALL SELECT *, 'top100k' FROM techs WHERE rank <= 100000
  UNION ALL SELECT *, 'top1m' FROM techs WHERE rank <= 1000000
  UNION ALL SELECT *, 'drupal' FROM techs WHERE list_contains(names, 'Drupal')
  UNION ALL SELECT *, 'magento' FROM techs WHERE list_contains(names, 'Magento')
  UNION ALL SELECT *, 'wordpress' FROM techs WHERE list_contains(names, 'WordPress')
)
"""

ROOT_PAGE_COUNTS_SQL = _LENSED_ROOT_PAGES_SQL + """
SELECT DATE '2025-06-01' AS date, 'numUrls' AS metric, client, lens, count(*) AS urls
FROM lensed GROUP BY client, lens
"""

BYTES_TOTAL_HISTOGRAM_SQL = _LENSED_ROOT_PAGES_SQL + """
, valued AS (
  SELECT client, lens,
    CASE WHEN json_valid(summary) AND json_type(summary, '$.bytesTotal') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN CAST(json_extract(summary, '$.bytesTotal') AS DOUBLE) END AS v
  FROM lensed
), counted AS (
  SELECT client, lens, CAST(floor(v / 102400) * 100 AS BIGINT) AS bin, count(*) AS volume
  FROM valued GROUP BY ALL
), shares AS (
  SELECT *, volume / sum(volume) OVER (PARTITION BY client, lens) AS pdf FROM counted
)
SELECT DATE '2025-06-01' AS date, 'bytesTotal' AS metric, client, lens, bin, volume, pdf,
  sum(pdf) OVER (PARTITION BY client, lens ORDER BY bin ASC NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf
FROM shares
"""

LLMS_TXT_RATE_SQL = _LENSED_ROOT_PAGES_SQL + """
SELECT DATE '2025-06-01' AS date, 'llmsTxt' AS metric, client, lens,
  round(100.0 * count_if(coalesce(json_valid(custom_metrics.other)
        AND json_type(custom_metrics.other, '$.llms_txt_validation.valid') = 'BOOLEAN'
        AND json_extract_string(custom_metrics.other, '$.llms_txt_validation.valid') = 'true', false)) / count(*), 2)
    AS percent
FROM lensed GROUP BY client, lens
"""

_WEIGHT_VALUES_SQL = _LENSED_ROOT_PAGES_SQL + """
, docs AS (SELECT client, lens, TRY_CAST(summary AS JSON) AS sj FROM lensed)
, raw AS (
  SELECT client, lens,
    json_extract(sj, '$.bytesCss') AS bytesCss, json_extract(sj, '$.bytesHtml') AS bytesHtml,
    json_extract(sj, '$.bytesOther') AS bytesOther, json_extract(sj, '$.bytesFont') AS bytesFont,
    json_extract(sj, '$.bytesImg') AS bytesImg, json_extract(sj, '$.bytesJS') AS bytesJs,
    json_extract(sj, '$.bytesTotal') AS bytesTotal, json_extract(sj, '$.bytesVideo') AS bytesVideo,
    json_extract(sj, '$.reqCss') AS reqCss, json_extract(sj, '$.reqFont') AS reqFont,
    json_extract(sj, '$.reqHtml') AS reqHtml, json_extract(sj, '$.reqImg') AS reqImg,
    json_extract(sj, '$.reqJS') AS reqJs, json_extract(sj, '$.reqOther') AS reqOther,
    json_extract(sj, '$.reqTotal') AS reqTotal, json_extract(sj, '$.reqVideo') AS reqVideo
  FROM docs
), long AS (
  SELECT * FROM raw UNPIVOT INCLUDE NULLS (j FOR metric IN (
    bytesCss, bytesHtml, bytesOther, bytesFont, bytesImg, bytesJs, bytesTotal, bytesVideo,
    reqCss, reqFont, reqHtml, reqImg, reqJs, reqOther, reqTotal, reqVideo))
), vals AS (
  SELECT client, lens, metric, json_type(j) AS t,
    CASE WHEN json_type(j) IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(j AS DOUBLE) END AS v
  FROM long
)
"""

WEIGHT_HISTOGRAMS_SQL = _WEIGHT_VALUES_SQL + """
, counted AS (
  SELECT metric, client, lens, CAST(CASE
      WHEN metric IN ('bytesImg', 'bytesTotal') THEN floor(v / 102400) * 100
      WHEN metric LIKE 'bytes%' THEN floor(v / 10240) * 10
      WHEN metric = 'reqTotal' THEN floor(v / 10) * 10
      ELSE v END AS DOUBLE) AS bin, count(*) AS volume
  FROM vals GROUP BY ALL
), shares AS (
  SELECT *, volume / sum(volume) OVER (PARTITION BY metric, client, lens) AS pdf FROM counted
)
SELECT DATE '2025-06-01' AS date, metric, client, lens, bin, volume, pdf,
  sum(pdf) OVER (PARTITION BY metric, client, lens ORDER BY bin ASC NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf
FROM shares
"""

WEIGHT_PERCENTILES_SQL = _WEIGHT_VALUES_SQL + """
, kept AS (
  SELECT * FROM vals
  WHERE v > 0 AND (metric <> 'bytesTotal' OR v = floor(v))
), q AS (
  SELECT metric, client, lens,
    quantile_disc(v, [101 / 1001, 251 / 1001, 501 / 1001, 751 / 1001, 901 / 1001]) AS qs
  FROM kept GROUP BY ALL
)
SELECT DATE '2025-06-01' AS date, metric, client, lens,
  round(qs[1] / CASE WHEN metric LIKE 'bytes%' THEN 1024 ELSE 1 END, 2) AS p10,
  round(qs[2] / CASE WHEN metric LIKE 'bytes%' THEN 1024 ELSE 1 END, 2) AS p25,
  round(qs[3] / CASE WHEN metric LIKE 'bytes%' THEN 1024 ELSE 1 END, 2) AS p50,
  round(qs[4] / CASE WHEN metric LIKE 'bytes%' THEN 1024 ELSE 1 END, 2) AS p75,
  round(qs[5] / CASE WHEN metric LIKE 'bytes%' THEN 1024 ELSE 1 END, 2) AS p90
FROM q
"""

AUDIT_PASS_RATES_SQL = _LENSED_ROOT_PAGES_SQL + """
, audits(metric, audit, unscored_fail) AS (VALUES
  ('fontDisplay', 'font-display', false), ('hreflang', 'hreflang', false), ('legible', 'font-size', false),
  ('linkText', 'link-text', false), ('canonical', 'canonical', true), ('a11yButtonName', 'button-name', true),
  ('a11yColorContrast', 'color-contrast', true), ('a11yImageAlt', 'image-alt', true), ('a11yLabel', 'label', true),
  ('a11yLinkName', 'link-name', true)
), docs AS (
  SELECT client, lens, TRY_CAST(lighthouse AS JSON) AS lj,
    lighthouse IS NOT NULL AND TRY_CAST(lighthouse AS JSON) IS NOT NULL
      AND json_type(TRY_CAST(lighthouse AS JSON)) <> 'NULL'
      AND NOT regexp_matches(lighthouse, '^\\s*\\{\\s*\\}\\s*$') AS nonempty
  FROM lensed
), scored AS (
  SELECT d.client, d.lens, a.metric, a.unscored_fail, d.nonempty,
    json_extract(d.lj, '$.audits."' || a.audit || '".score') AS s
  FROM docs d CROSS JOIN audits a
), judged AS (
  SELECT client, lens, metric,
    CASE WHEN unscored_fail THEN nonempty ELSE s IS NOT NULL AND json_type(s) <> 'NULL' END AS counted,
    coalesce((json_type(s) = 'BOOLEAN' AND json_extract_string(s, '$') = 'true')
      OR (json_type(s) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(s AS DOUBLE) = 1)
      OR (json_type(s) = 'VARCHAR' AND json_extract_string(s, '$') IN ('1', 'true')), false) AS passes
  FROM scored
)
SELECT DATE '2025-06-01' AS date, metric, client, lens,
  round(100.0 * count_if(passes AND counted) / count_if(counted), 2) AS percent
FROM judged GROUP BY ALL HAVING count_if(counted) > 0
"""

FEATURE_ADOPTION_RATES_SQL = _LENSED_ROOT_PAGES_SQL + """
, feats(metric, fid, fname, count_all) AS (VALUES
  ('storageEstimate', '1371', 'DurableStorageEstimate', false), ('contentIndex', '2983', 'ContentIndexAdd', false),
  ('asyncClipboardRead', '2369', 'AsyncClipboardAPIRead', false), ('badgeClear', '2727', 'BadgeClear', false),
  ('badgeSet', '2726', 'BadgeSet', false),
  ('getInstalledRelatedApps', '1870', 'V8Navigator_GetInstalledRelatedApps_Method', false),
  ('idleDetection', '2834', 'IdleDetectionStart', false), ('notificationTriggers', '3017', 'NotificationShowTrigger', false),
  ('periodicBackgroundSync', '2930', 'PeriodicBackgroundSync', false),
  ('periodicBackgroundSyncRegister', '2931', 'PeriodicBackgroundSyncRegister', false),
  ('quicTransport', '3184', 'QuicTransport', false), ('screenWakeLock', '3005', 'WakeLockAcquireScreenLock', false),
  ('storagePersist', '3018', 'DurableStoragePersist', false), ('swControlledPages', '990', 'ServiceWorkerControlledPage', true),
  ('webSocketStream', '3018', 'WebSocketStreamConstructor', true)
), matched AS (
  SELECT l.client, l.lens, f.metric, f.count_all,
    list_filter(coalesce(l.features, []), lambda e: e.id = f.fid OR e.feature = f.fname) AS m
  FROM lensed l CROSS JOIN feats f
), counted AS (
  SELECT client, lens, metric,
    CASE WHEN count_all THEN len(m) ELSE len(list_filter(m, lambda e: e.id IS NOT NULL)) END AS num,
    greatest(len(m), 1) AS den
  FROM matched
)
SELECT DATE '2025-06-01' AS date, metric, client, lens, sum(num) AS num_urls,
  round(100.0 * sum(num) / sum(den), 5) AS percent
FROM counted GROUP BY ALL
"""

IMG_LAZY_RATE_SQL = _LENSED_ROOT_PAGES_SQL + """
, docs AS (
  SELECT client, lens, page,
    json_extract(TRY_CAST(custom_metrics.other AS JSON), '$."img-loading-attr"') AS attrs
  FROM lensed
), flagged AS (
  SELECT client, lens, page,
    coalesce(json_type(attrs) = 'ARRAY' AND list_bool_or(list_transform(CAST(attrs AS JSON[]),
      lambda e: json_type(e) = 'VARCHAR' AND lower(json_extract_string(e, '$')) = 'lazy')), false) AS lazy
  FROM docs
)
SELECT DATE '2025-06-01' AS date, 'imgLazy' AS metric, client, lens,
  round(100.0 * count(DISTINCT page) FILTER (WHERE lazy) / count(DISTINCT page), 2) AS percent
FROM flagged GROUP BY ALL
"""


def _num_sql(doc: str, path: str) -> str:
    """SQL for a JSON number at ``path`` as a double (null for any other type)."""
    return (f"CASE WHEN json_type({doc}, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN TRY_CAST(json_extract({doc}, '{path}') AS DOUBLE) END")


def _int_sql(doc: str, path: str) -> str:
    """SQL for a JSON number without fractional part at ``path``."""
    v = _num_sql(doc, path)
    return f"CASE WHEN {v} = floor({v}) THEN {v} END"


_TIMING_VALUES_SQL = _LENSED_ROOT_PAGES_SQL + f"""
, docs AS (
  SELECT client, lens, lighthouse, TRY_CAST(summary AS JSON) AS sj, TRY_CAST(payload AS JSON) AS pj,
    TRY_CAST(lighthouse AS JSON) AS lj
  FROM lensed
), vals AS (
  SELECT client, lens,
    lighthouse IS NOT NULL AND lj IS NOT NULL AND json_type(lj) <> 'NULL'
      AND NOT regexp_matches(lighthouse, '^\\s*\\{{\\s*\\}}\\s*$') AS nonempty,
    coalesce({_num_sql('lj', '$.audits.interactive.numericValue')},
             {_num_sql('lj', '$.audits."consistently-interactive".rawValue')},
             {_num_sql('lj', '$.audits.interactive.rawValue')}) AS ttci_h,
    coalesce({_num_sql('lj', '$.audits.interactive.numericValue')},
             {_num_sql('lj', '$.audits.interactive.rawValue')},
             {_num_sql('lj', '$.audits."consistently-interactive".rawValue')}) AS ttci_p,
    CASE WHEN json_exists(lj, '$.audits."bootup-time".numericValue')
         THEN {_num_sql('lj', '$.audits."bootup-time".numericValue')}
         ELSE {_num_sql('lj', '$.audits."bootup-time".rawValue')} END AS bootup_h,
    coalesce({_num_sql('lj', '$.audits."bootup-time".numericValue')},
             {_num_sql('lj', '$.audits."bootup-time".rawValue')}) AS bootup_p,
    {_int_sql('pj', '$."_cpu.v8.compile"')} AS compile,
    {_num_sql('sj', '$.onContentLoaded')} AS dcl,
    {_num_sql('sj', '$.onLoad')} AS ol,
    {_num_sql('pj', '$."_chromeUserTiming.firstContentfulPaint"')} AS fcp,
    {_num_sql('pj', '$._SpeedIndex')} AS si,
    {_int_sql('sj', '$._connections')} AS tcp
  FROM docs
)
"""

TIMING_HISTOGRAMS_SQL = _TIMING_VALUES_SQL + """
, binned AS (
  SELECT client, lens, 'ttci' AS metric, floor(ttci_h / 1000) AS bin FROM vals
  UNION ALL SELECT client, lens, 'bootupJs', floor(bootup_h / 100) / 10 FROM vals
  UNION ALL SELECT client, lens, 'compileJs', compile FROM vals WHERE compile >= 0
  UNION ALL SELECT client, lens, 'dcl', floor(dcl / 1000) FROM vals WHERE dcl > 0
  UNION ALL SELECT client, lens, 'ol', floor(ol / 1000) FROM vals WHERE ol > 0
  UNION ALL SELECT client, lens, 'fcp', floor(fcp / 1000) FROM vals WHERE floor(fcp / 1000) >= 0
  UNION ALL SELECT client, lens, 'speedIndex', floor(si / 1000) * 1000 FROM vals
  UNION ALL SELECT client, lens, 'tcp', tcp FROM vals WHERE tcp > 0
), counted AS (
  SELECT metric, client, lens, CAST(bin AS DOUBLE) AS bin, count(*) AS volume
  FROM binned WHERE bin IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT *, volume / sum(volume) OVER (PARTITION BY metric, client, lens) AS pdf FROM counted
)
SELECT DATE '2025-06-01' AS date, metric, client, lens, bin, volume, pdf,
  sum(pdf) OVER (PARTITION BY metric, client, lens ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf
FROM shares
"""

_GRID_A = "[101 / 1001, 251 / 1001, 501 / 1001, 751 / 1001, 901 / 1001]"
_GRID_B = "[0.10, 0.25, 0.50, 0.75, 0.90]"

TIMING_PERCENTILES_SQL = _TIMING_VALUES_SQL + f"""
, q AS (
  SELECT client, lens, 'ttci' AS metric, quantile_disc(ttci_p, {_GRID_B}) AS qs, 1000 AS div, true AS rnd
  FROM vals GROUP BY ALL
  UNION ALL SELECT client, lens, 'bootupJs', quantile_disc(bootup_p, {_GRID_B}), 1000, true
  FROM vals WHERE nonempty GROUP BY ALL
  UNION ALL SELECT client, lens, 'compileJs', quantile_disc(compile, {_GRID_B}), 1, true
  FROM vals WHERE compile >= 0 GROUP BY ALL
  UNION ALL SELECT client, lens, 'dcl', quantile_disc(dcl, {_GRID_A}), 1, true FROM vals WHERE dcl > 0 GROUP BY ALL
  UNION ALL SELECT client, lens, 'ol', quantile_disc(ol, {_GRID_A}), 1000, true FROM vals WHERE ol > 0 GROUP BY ALL
  UNION ALL SELECT client, lens, 'fcp', quantile_disc(fcp, {_GRID_A}), 1024, true FROM vals GROUP BY ALL
  UNION ALL SELECT client, lens, 'speedIndex', quantile_disc(si, {_GRID_A}), 1000, true FROM vals GROUP BY ALL
  UNION ALL SELECT client, lens, 'tcp', quantile_disc(tcp, {_GRID_A}), 1, false FROM vals WHERE tcp > 0 GROUP BY ALL
)
SELECT DATE '2025-06-01' AS date, metric, client, lens,
  CASE WHEN rnd THEN round(qs[1] / div, 2) ELSE qs[1] / div END AS p10,
  CASE WHEN rnd THEN round(qs[2] / div, 2) ELSE qs[2] / div END AS p25,
  CASE WHEN rnd THEN round(qs[3] / div, 2) ELSE qs[3] / div END AS p50,
  CASE WHEN rnd THEN round(qs[4] / div, 2) ELSE qs[4] / div END AS p75,
  CASE WHEN rnd THEN round(qs[5] / div, 2) ELSE qs[5] / div END AS p90
FROM q WHERE NOT (metric = 'fcp' AND qs[3] IS NULL)
"""

_SAVINGS_VALUES_SQL = _LENSED_ROOT_PAGES_SQL + f"""
, docs AS (
  SELECT client, lens, TRY_CAST(payload AS JSON) AS pj, TRY_CAST(lighthouse AS JSON) AS lj FROM lensed
), vals AS (
  SELECT client, lens,
    {_num_sql('pj', '$._gzip_savings')} AS gzip,
    {_num_sql('pj', '$._image_savings')} AS img,
    coalesce({_int_sql('lj', '$.audits."offscreen-images".details.overallSavingsBytes')},
             {_int_sql('lj', '$.audits."offscreen-images".extendedInfo.value.wastedKb')} * 1024) AS offscreen,
    coalesce({_int_sql('lj', '$.audits."uses-optimized-images".details.overallSavingsBytes')},
             {_int_sql('lj', '$.audits."uses-optimized-images".extendedInfo.value.wastedKb')} * 1024) AS optimized
  FROM docs
), long AS (
  SELECT client, lens, 'gzipSavings' AS metric, gzip AS v, floor(gzip / 2048) * 2 AS bin FROM vals
  UNION ALL SELECT client, lens, 'imgSavings', img, floor(img / 10240) * 10 FROM vals
  UNION ALL SELECT client, lens, 'offscreenImages', offscreen, floor(offscreen / 10240) * 10 FROM vals
  UNION ALL SELECT client, lens, 'optimizedImages', optimized, floor(optimized / 10240) * 10 FROM vals
)
"""

SAVINGS_HISTOGRAMS_SQL = _SAVINGS_VALUES_SQL + """
, counted AS (
  SELECT metric, client, lens, CAST(bin AS DOUBLE) AS bin, count(*) AS volume
  FROM long WHERE v IS NOT NULL GROUP BY ALL
), shares AS (
  SELECT *, volume / sum(volume) OVER (PARTITION BY metric, client, lens) AS pdf FROM counted
)
SELECT DATE '2025-06-01' AS date, metric, client, lens, bin, volume, pdf,
  sum(pdf) OVER (PARTITION BY metric, client, lens ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf
FROM shares
"""

SAVINGS_PERCENTILES_SQL = _SAVINGS_VALUES_SQL + f"""
, q AS (SELECT metric, client, lens, quantile_disc(v, {_GRID_A}) AS qs FROM long GROUP BY ALL)
SELECT DATE '2025-06-01' AS date, metric, client, lens,
  round(qs[1] / 1024, 2) AS p10, round(qs[2] / 1024, 2) AS p25, round(qs[3] / 1024, 2) AS p50,
  round(qs[4] / 1024, 2) AS p75, round(qs[5] / 1024, 2) AS p90
FROM q
"""

A11Y_SCORE_PERCENTILES_SQL = _LENSED_ROOT_PAGES_SQL + f"""
, docs AS (
  SELECT client, lens, lighthouse, TRY_CAST(lighthouse AS JSON) AS lj FROM lensed
), nonempty AS (
  SELECT client, lens, lj,
    list_filter(TRY_CAST(json_extract(lj, '$.reportCategories') AS JSON[]),
                lambda e: json_extract_string(e, '$.name') = 'Accessibility')[1] AS older
  FROM docs
  WHERE lighthouse IS NOT NULL AND lj IS NOT NULL AND json_type(lj) <> 'NULL'
    AND NOT regexp_matches(lighthouse, '^\\s*\\{{\\s*\\}}\\s*$')
), vals AS (
  SELECT client, lens, coalesce(
    CASE WHEN json_type(lj, '$.categories.accessibility.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract(lj, '$.categories.accessibility.score') AS DOUBLE)
         WHEN json_type(lj, '$.categories.accessibility.score') = 'VARCHAR'
         THEN TRY_CAST(json_extract_string(lj, '$.categories.accessibility.score') AS DOUBLE) END * 100,
    CASE WHEN json_type(older, '$.score') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN TRY_CAST(json_extract(older, '$.score') AS DOUBLE)
         WHEN json_type(older, '$.score') = 'VARCHAR'
         THEN TRY_CAST(json_extract_string(older, '$.score') AS DOUBLE) END) AS v
  FROM nonempty
), q AS (SELECT client, lens, quantile_disc(v, {_GRID_B}) AS qs FROM vals GROUP BY ALL)
SELECT DATE '2025-06-01' AS date, 'a11yScores' AS metric, client, lens,
  round(qs[1], 2) AS p10, round(qs[2], 2) AS p25, round(qs[3], 2) AS p50, round(qs[4], 2) AS p75,
  round(qs[5], 2) AS p90
FROM q
"""

PAGE_LENSES_SQL = """
WITH rows AS (
  SELECT *, coalesce(list_transform(technologies, lambda t: t.technology), []) AS names FROM staging_pages
  WHERE date = DATE '2025-06-01' AND client IN ('desktop', 'mobile')
)
SELECT date, client, page, is_root_page, 'all' AS lens FROM rows
UNION ALL SELECT date, client, page, is_root_page, 'top1k' FROM rows WHERE rank <= 1000
UNION ALL SELECT date, client, page, is_root_page, 'top10k' FROM rows WHERE rank <= 10000
UNION ALL SELECT date, client, page, is_root_page, 'top100k' FROM rows WHERE rank <= 100000
UNION ALL SELECT date, client, page, is_root_page, 'top1m' FROM rows WHERE rank <= 1000000
UNION ALL SELECT date, client, page, is_root_page, 'drupal' FROM rows WHERE list_contains(names, 'Drupal')
UNION ALL SELECT date, client, page, is_root_page, 'magento' FROM rows WHERE list_contains(names, 'Magento')
UNION ALL SELECT date, client, page, is_root_page, 'wordpress' FROM rows WHERE list_contains(names, 'WordPress')
"""
