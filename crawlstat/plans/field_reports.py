"""Real-user (field) report metrics, by client and lens of the matching root page.

Field data of month ``f`` is matched to root pages of the crawl of month
``f`` on ``page = origin + '/'`` and client. Field data arrives a month late,
so a report run for crawl month ``m`` uses ``f`` = the month before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.functions import vitals as V
from crawlstat.functions.lenses import lens_array
from crawlstat.functions.numbers import round_half_away
from crawlstat.operators.histogram import histogram
from crawlstat.plans.page_reports import HISTOGRAM_COLUMNS
from crawlstat.sources import tables as T

# Field month used when none is given.
DEFAULT_FIELD_MONTH = dt.date(2025, 5, 1)

RATE_COLUMNS = ("date", "metric", "client", "lens", "percent")

# Share metrics: (metric, density column, triple, threshold).
ORIGIN_SHARES = (
    ("cruxFastFcp", "fast_fcp", "fcp", V.GOOD_SHARE),
    ("cruxFastLcp", "fast_lcp", "lcp", V.GOOD_SHARE),
    ("cruxFastInp", "fast_inp", "inp", V.GOOD_SHARE),
    ("cruxFastTtfb", "fast_ttfb", "ttfb", V.GOOD_SHARE),
    ("cruxFastDcl", "fast_dcl", "dcl", V.GOOD_SHARE),
    ("cruxFastFp", "fast_fp", "fp", V.GOOD_SHARE),
    ("cruxFastOl", "fast_ol", "ol", V.GOOD_SHARE),
    ("cruxSlowFcp", "slow_fcp", "fcp", V.POOR_SHARE),
    ("cruxSlowLcp", "slow_lcp", "lcp", V.POOR_SHARE),
    ("cruxSlowInp", "slow_inp", "inp", V.POOR_SHARE),
    ("cruxSlowTtfb", "slow_ttfb", "ttfb", V.POOR_SHARE),
    ("cruxSmallCls", "small_cls", "cls", V.GOOD_SHARE),
    ("cruxLargeCls", "large_cls", "cls", V.POOR_SHARE),
)

# Spread histograms: (metric, column path, integer scale of start/end, step, cap, bin divisor).
# CLS bins are decimals in hundredths; they are spread in integer hundredths.
SPREAD_HISTOGRAMS = (
    ("cruxFp", "first_paint", 1, 100, 5000, 1000.0),
    ("cruxFcp", "first_contentful_paint", 1, 100, 5000, 1000.0),
    ("cruxDcl", "dom_content_loaded", 1, 100, 5000, 1000.0),
    ("cruxOl", "onload", 1, 100, 5000, 1000.0),
    ("cruxLcp", "largest_contentful_paint", 1, 100, 5000, 1000.0),
    ("cruxCls", "layout_instability.cumulative_layout_shift", 100, 1, 1000, 100.0),
)

DENSITY_HISTOGRAMS = (
    ("cruxInp", "interaction_to_next_paint"),
    ("cruxTtfb", "experimental.time_to_first_byte"),
)


def root_page_lenses(spark: SparkSession, data_dir: str, month) -> DataFrame:
    """Distinct (date, client, page, lens) of the month's root pages."""
    pages = T.root_pages(T.read(spark, data_dir, T.STAGING_PAGES), month)
    return pages.select("date", "client", "page", F.explode(lens_array()).alias("lens")).distinct()


def month_of(yyyymm_col: Column) -> Column:
    """First day of the month of a ``yyyymm`` number."""
    return F.make_date(F.floor(yyyymm_col / 100).cast("int"), (yyyymm_col % 100).cast("int"), F.lit(1))


def _of_months(df: DataFrame, month) -> DataFrame:
    return df.where(F.col("yyyymm").isin(*[T.yyyymm(m) for m in T.as_months(month)])).withColumn(
        "date", month_of(F.col("yyyymm")))


def summary_clients(summary: DataFrame) -> DataFrame:
    """Field summary rows of desktop and phone as clients desktop and mobile."""
    client = F.when(F.col("device") == "desktop", "desktop").when(F.col("device") == "phone", "mobile")
    return summary.withColumn("client", client).where(F.col("client").isNotNull())


def _lenses_or(spark, data_dir, month, lenses):
    return lenses if lenses is not None else root_page_lenses(spark, data_dir, month)


def _field_summary_with_lenses(spark, data_dir, month, lenses=None) -> DataFrame:
    summary = _of_months(T.read(spark, data_dir, T.FIELD_DEVICE_SUMMARY).drop("date"), month)
    summary = summary_clients(summary).withColumn("page", F.concat("origin", F.lit("/")))
    return summary.join(_lenses_or(spark, data_dir, month, lenses), ["date", "client", "page"])


def _distinct_origin_rate(rows: DataFrame, keys) -> DataFrame:
    """percent = distinct passing origins / distinct counted origins, per keys."""
    per_origin = rows.groupBy(*keys, "origin").agg(
        F.max(F.col("passes").cast("int")).alias("passes"), F.max(F.col("counted").cast("int")).alias("counted")
    )
    agg = per_origin.groupBy(*keys).agg(F.sum("passes").alias("passing"), F.sum("counted").alias("eligible"))
    return agg.select(
        *keys, F.when(F.col("eligible") > 0, round_half_away(F.col("passing") * 100.0 / F.col("eligible"), 2)).alias("percent")
    )


def field_origin_shares(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH,
                        lenses: DataFrame | None = None) -> DataFrame:
    """Percent of origins whose fast (or slow) share meets its threshold, 13 metrics."""
    joined = _field_summary_with_lenses(spark, data_dir, month, lenses)
    items = [
        F.named_struct(
            F.lit("metric"), F.lit(m),
            F.lit("passes"), F.coalesce(V.share(col, triple) >= thr, F.lit(False)),
            F.lit("counted"), F.coalesce(V.triple_sum(triple) > 0, F.lit(False)),
        )
        for m, col, triple, thr in ORIGIN_SHARES
    ]
    rows = joined.select("date", "client", "lens", "origin", F.inline(F.array(*items)))
    out = _distinct_origin_rate(rows, ["date", "metric", "client", "lens"])
    return out.select(*RATE_COLUMNS)


# First field month judged by INP rather than FID.
INP_FROM_YYYYMM = 202402


def cwv_passes(yyyymm_col: Column) -> Column:
    """Origin passes loading, layout stability and responsiveness (INP from 2024-02, FID before)."""
    def responsive(x):
        return F.col(f"p75_{x}").isNull() | F.coalesce(V.is_good(x), F.lit(False))
    resp = F.when(yyyymm_col >= INP_FROM_YYYYMM, responsive("inp")).otherwise(responsive("fid"))
    return F.coalesce(V.is_good("lcp") & V.is_good("cls") & resp, F.lit(False))


def field_cwv_pass_rate(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH,
                        lenses: DataFrame | None = None) -> DataFrame:
    """Percent of origins passing all core web vitals."""
    joined = _field_summary_with_lenses(spark, data_dir, month, lenses)
    counted = joined.where(F.col("p75_lcp").isNotNull() & F.col("p75_cls").isNotNull())
    rows = counted.select(
        "date", "client", "lens", "origin", cwv_passes(F.col("yyyymm")).alias("passes"), F.lit(True).alias("counted")
    ).withColumn("metric", F.lit("cruxPassesCWV"))
    out = _distinct_origin_rate(rows, ["date", "metric", "client", "lens"])
    return out.select(*RATE_COLUMNS)


def _field_histogram_rows(spark, data_dir, month, lenses=None) -> DataFrame:
    hist = _of_months(T.read(spark, data_dir, T.FIELD_HISTOGRAMS), month)
    client = F.when(F.col("form_factor.name") == "desktop", "desktop").otherwise("mobile")
    hist = hist.withColumn("client", client).withColumn("page", F.concat("origin", F.lit("/")))
    return hist.join(_lenses_or(spark, data_dir, month, lenses), ["date", "client", "page"])


def _bin_struct(metric: str, scale: int):
    def to_struct(b):
        return F.named_struct(
            F.lit("metric"), F.lit(metric),
            F.lit("start"), (b["start"] * scale).cast("long"),
            F.lit("end"), (b["end"] * scale).cast("long"),
            F.lit("density"), b["density"].cast("double"),
        )
    return to_struct


def _bins(metrics, scale_of=None) -> Column:
    """Array of (metric, start, end, density) structs over the given histogram columns."""
    parts = []
    for spec in metrics:
        metric, path = spec[0], spec[1]
        scale = scale_of(spec) if scale_of else 1
        parts.append(F.transform(F.col(f"{path}.histogram.bin"), _bin_struct(metric, scale)))
    return F.flatten(F.array(*[F.coalesce(p, F.array()) for p in parts]))


def field_spread_histograms(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH,
                            lenses: DataFrame | None = None) -> DataFrame:
    """Field histograms with each source bin spread evenly over fixed steps."""
    joined = _field_histogram_rows(spark, data_dir, month, lenses)
    bins = joined.select("date", "client", "lens", F.inline(_bins(SPREAD_HISTOGRAMS, scale_of=lambda s: s[2])))
    bins = bins.where((F.col("end") > F.col("start")) & (F.col("density") > 0))
    # Pre-aggregate equal source bins before spreading, so the fan-out is per distinct bin, not per origin.
    per_bin = bins.groupBy("date", "metric", "client", "lens", "start", "end").agg(F.sum("density").alias("density"))
    step = F.element_at(F.create_map(*[x for s in SPREAD_HISTOGRAMS for x in (F.lit(s[0]), F.lit(s[3]))]), F.col("metric"))
    cap = F.element_at(F.create_map(*[x for s in SPREAD_HISTOGRAMS for x in (F.lit(s[0]), F.lit(s[4]))]), F.col("metric"))
    div = F.element_at(F.create_map(*[x for s in SPREAD_HISTOGRAMS for x in (F.lit(s[0]), F.lit(s[5]))]), F.col("metric"))
    width = F.least(F.col("end") - F.col("start"), cap)
    points = F.floor(width / step)
    spread = per_bin.select(
        "date", "metric", "client", "lens", "start", step.alias("step"), div.alias("div"),
        (F.col("density") / (width / step)).alias("weight"),
        F.when(points >= 1, F.sequence(F.lit(0).cast("long"), points - 1)).otherwise(
            F.array().cast("array<bigint>")).alias("ks"),
    )
    pts = spread.select(
        "date", "metric", "client", "lens", "weight",
        F.explode("ks").alias("k"), "start", "step", "div",
    ).withColumn("point", F.col("start") + F.col("k") * F.col("step")).select(
        "date", "metric", "client", "lens", "weight",
        F.when(F.col("metric") == "cruxCls", round_half_away(F.col("point") / F.col("div"), 2))
        .otherwise(F.col("point") / F.col("div")).alias("bin"),
    )
    hist = histogram(pts, ["date", "metric", "client", "lens"], "bin", weight=F.col("weight"))
    return hist.select(*HISTOGRAM_COLUMNS)


def field_density_histograms(spark: SparkSession, data_dir: str, month=DEFAULT_FIELD_MONTH,
                             lenses: DataFrame | None = None) -> DataFrame:
    """Field histograms summing densities by source bin start, unscaled."""
    joined = _field_histogram_rows(spark, data_dir, month, lenses)
    bins = joined.select("date", "client", "lens", F.inline(_bins(DENSITY_HISTOGRAMS)))
    rows = bins.select("date", "metric", "client", "lens", F.col("start").cast("double").alias("bin"), "density")
    hist = histogram(rows, ["date", "metric", "client", "lens"], "bin", weight=F.col("density"))
    return hist.select(*HISTOGRAM_COLUMNS)


# Reference SQL (DuckDB) of the default-month field shares and vitals pass rate.
_FIELD_JOINED_SQL = """
WITH roots AS (
  SELECT * FROM staging_pages
  WHERE date = DATE '2025-05-01' AND client IN ('desktop', 'mobile') AND is_root_page
), keyed AS (
  SELECT client, page, 'all' AS lens FROM roots
  UNION ALL SELECT client, page, 'top1k' FROM roots WHERE rank <= 1000
  UNION ALL SELECT client, page, 'top10k' FROM roots WHERE rank <= 10000
  UNION ALL SELECT client, page, 'top100k' FROM roots WHERE rank <= 100000
  UNION ALL SELECT client, page, 'top1m' FROM roots WHERE rank <= 1000000
  UNION ALL SELECT client, page, 'drupal' FROM roots
    WHERE list_contains(list_transform(technologies, lambda t: t.technology), 'Drupal')
  UNION ALL SELECT client, page, 'magento' FROM roots
    WHERE list_contains(list_transform(technologies, lambda t: t.technology), 'Magento')
  UNION ALL SELECT client, page, 'wordpress' FROM roots
    WHERE list_contains(list_transform(technologies, lambda t: t.technology), 'WordPress')
), page_lenses AS (
  SELECT DISTINCT * FROM keyed
), field AS (
  SELECT *, CASE device WHEN 'desktop' THEN 'desktop' ELSE 'mobile' END AS client, origin || '/' AS page
  FROM field_device_summary WHERE yyyymm = 202505 AND device IN ('desktop', 'phone')
), joined AS (
  SELECT f.*, p.lens FROM field f JOIN page_lenses p USING (client, page)
)
"""

FIELD_ORIGIN_SHARES_SQL = _FIELD_JOINED_SQL + """
, shares AS (
  SELECT client, lens, origin, 'cruxFastFcp' AS metric, fast_fcp / nullif(fast_fcp + avg_fcp + slow_fcp, 0) >= 0.75 AS passes, fast_fcp + avg_fcp + slow_fcp > 0 AS counted FROM joined
  UNION ALL SELECT client, lens, origin, 'cruxFastLcp', fast_lcp / nullif(fast_lcp + avg_lcp + slow_lcp, 0) >= 0.75, fast_lcp + avg_lcp + slow_lcp > 0 FROM joined
  UNION ALL SELECT client, lens, origin, 'cruxFastInp', fast_inp / nullif(fast_inp + avg_inp + slow_inp, 0) >= 0.75, fast_inp + avg_inp + slow_inp > 0 FROM joined
  UNION ALL SELECT client, lens, origin, 'cruxFastTtfb', fast_ttfb / nullif(fast_ttfb + avg_ttfb + slow_ttfb, 0) >= 0.75, fast_ttfb + avg_ttfb + slow_ttfb > 0 FROM joined
  UNION ALL SELECT client, lens, origin, 'cruxFastDcl', fast_dcl / nullif(fast_dcl + avg_dcl + slow_dcl, 0) >= 0.75, fast_dcl + avg_dcl + slow_dcl > 0 FROM joined
  UNION ALL SELECT client, lens, origin, 'cruxFastFp', fast_fp / nullif(fast_fp + avg_fp + slow_fp, 0) >= 0.75, fast_fp + avg_fp + slow_fp > 0 FROM joined
  UNION ALL SELECT client, lens, origin, 'cruxFastOl', fast_ol / nullif(fast_ol + avg_ol + slow_ol, 0) >= 0.75, fast_ol + avg_ol + slow_ol > 0 FROM joined
  UNION ALL SELECT client, lens, origin, 'cruxSlowFcp', slow_fcp / nullif(fast_fcp + avg_fcp + slow_fcp, 0) >= 0.25, fast_fcp + avg_fcp + slow_fcp > 0 FROM joined
  UNION ALL SELECT client, lens, origin, 'cruxSlowLcp', slow_lcp / nullif(fast_lcp + avg_lcp + slow_lcp, 0) >= 0.25, fast_lcp + avg_lcp + slow_lcp > 0 FROM joined
  UNION ALL SELECT client, lens, origin, 'cruxSlowInp', slow_inp / nullif(fast_inp + avg_inp + slow_inp, 0) >= 0.25, fast_inp + avg_inp + slow_inp > 0 FROM joined
  UNION ALL SELECT client, lens, origin, 'cruxSlowTtfb', slow_ttfb / nullif(fast_ttfb + avg_ttfb + slow_ttfb, 0) >= 0.25, fast_ttfb + avg_ttfb + slow_ttfb > 0 FROM joined
  UNION ALL SELECT client, lens, origin, 'cruxSmallCls', small_cls / nullif(small_cls + medium_cls + large_cls, 0) >= 0.75, small_cls + medium_cls + large_cls > 0 FROM joined
  UNION ALL SELECT client, lens, origin, 'cruxLargeCls', large_cls / nullif(small_cls + medium_cls + large_cls, 0) >= 0.25, small_cls + medium_cls + large_cls > 0 FROM joined
)
SELECT DATE '2025-05-01' AS date, metric, client, lens,
  CASE WHEN count(DISTINCT origin) FILTER (WHERE counted) > 0
       THEN round(100.0 * count(DISTINCT origin) FILTER (WHERE passes)
                  / count(DISTINCT origin) FILTER (WHERE counted), 2) END AS percent
FROM shares GROUP BY ALL
"""

FIELD_CWV_PASS_RATE_SQL = _FIELD_JOINED_SQL + """
, judged AS (
  SELECT client, lens, origin,
    coalesce(fast_lcp / nullif(fast_lcp + avg_lcp + slow_lcp, 0) >= 0.75
      AND small_cls / nullif(small_cls + medium_cls + large_cls, 0) >= 0.75
      AND (p75_inp IS NULL OR coalesce(fast_inp / nullif(fast_inp + avg_inp + slow_inp, 0) >= 0.75, false)),
      false) AS passes
  FROM joined WHERE p75_lcp IS NOT NULL AND p75_cls IS NOT NULL
)
SELECT DATE '2025-05-01' AS date, 'cruxPassesCWV' AS metric, client, lens,
  round(100.0 * count(DISTINCT origin) FILTER (WHERE passes) / count(DISTINCT origin), 2) AS percent
FROM judged GROUP BY ALL
"""

_FIELD_HISTOGRAM_ROWS_SQL = _FIELD_JOINED_SQL.split("), field AS (")[0] + """
), hist AS (
  SELECT *, CASE WHEN form_factor.name = 'desktop' THEN 'desktop' ELSE 'mobile' END AS client, origin || '/' AS page
  FROM field_histograms WHERE yyyymm = 202505
), joined AS (
  SELECT h.*, p.lens FROM hist h JOIN page_lenses p USING (client, page)
)
"""

FIELD_DENSITY_HISTOGRAMS_SQL = _FIELD_HISTOGRAM_ROWS_SQL + """
, bins AS (
  SELECT client, lens, 'cruxInp' AS metric, unnest(interaction_to_next_paint.histogram.bin) AS b FROM joined
  UNION ALL
  SELECT client, lens, 'cruxTtfb', unnest(experimental.time_to_first_byte.histogram.bin) FROM joined
), counted AS (
  SELECT metric, client, lens, CAST(b.start AS DOUBLE) AS bin, sum(b.density) AS volume FROM bins GROUP BY ALL
), shares AS (
  SELECT *, volume / sum(volume) OVER (PARTITION BY metric, client, lens) AS pdf FROM counted
)
SELECT DATE '2025-05-01' AS date, metric, client, lens, bin, volume, pdf,
  sum(pdf) OVER (PARTITION BY metric, client, lens ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf
FROM shares
"""

FIELD_SPREAD_HISTOGRAMS_SQL = _FIELD_HISTOGRAM_ROWS_SQL + """
, bins AS (
  SELECT client, lens, 'cruxFp' AS metric, unnest(first_paint.histogram.bin) AS b FROM joined
  UNION ALL SELECT client, lens, 'cruxFcp', unnest(first_contentful_paint.histogram.bin) FROM joined
  UNION ALL SELECT client, lens, 'cruxDcl', unnest(dom_content_loaded.histogram.bin) FROM joined
  UNION ALL SELECT client, lens, 'cruxOl', unnest(onload.histogram.bin) FROM joined
  UNION ALL SELECT client, lens, 'cruxLcp', unnest(largest_contentful_paint.histogram.bin) FROM joined
), ms AS (
  SELECT client, lens, metric, b.start AS s, least(b."end" - b.start, 5000) AS w, b.density AS d
  FROM bins WHERE b."end" > b.start AND b.density > 0
), ms_points AS (
  SELECT client, lens, metric, (s + 100 * k) / 1000.0 AS bin, d / (w / 100.0) AS weight
  FROM ms, range(0, CAST(floor(w / 100) AS BIGINT)) AS t(k)
), cls AS (
  SELECT client, lens, 'cruxCls' AS metric, CAST(round(b.start * 100) AS BIGINT) AS s,
    least(CAST(round(b."end" * 100) AS BIGINT) - CAST(round(b.start * 100) AS BIGINT), 1000) AS w, b.density AS d
  FROM (SELECT client, lens, unnest(layout_instability.cumulative_layout_shift.histogram.bin) AS b FROM joined)
  WHERE b."end" > b.start AND b.density > 0
), cls_points AS (
  SELECT client, lens, metric, round((s + k) / 100.0, 2) AS bin, d / w AS weight
  FROM cls, range(0, w) AS t(k)
), counted AS (
  SELECT metric, client, lens, round(bin, 9) AS bin, sum(weight) AS volume
  FROM (SELECT * FROM ms_points UNION ALL SELECT * FROM cls_points) GROUP BY ALL
), shares AS (
  SELECT *, volume / sum(volume) OVER (PARTITION BY metric, client, lens) AS pdf FROM counted
)
SELECT DATE '2025-05-01' AS date, metric, client, lens, bin, volume, pdf,
  sum(pdf) OVER (PARTITION BY metric, client, lens ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf
FROM shares
"""
