"""Request metrics of root pages, by client and lens of the embedding page.

Requests are by far the largest crawl table, so they are reduced before they
meet the pages: each job first aggregates requests per page key (and bin),
then joins those per-page partial results to the page lenses. The join moves
one row per page instead of one per request.

A request belongs to the root page with equal date, client, root flag, rank
and page; a null rank never matches, and a page key that is repeated in the
pages table joins once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.functions import json as J
from crawlstat.functions.lenses import lens_array
from crawlstat.functions.numbers import round_half_away
from crawlstat.operators.histogram import histogram
from crawlstat.plans.page_reports import DEFAULT_MONTH, HISTOGRAM_COLUMNS
from crawlstat.sources import tables as T

PAGE_KEY = ("date", "client", "is_root_page", "rank", "page")


def page_key_lenses(pages: DataFrame, month) -> DataFrame:
    """Distinct (page key, lens) pairs of the month's root pages."""
    return (
        T.root_pages(pages, month)
        .select(*PAGE_KEY, F.explode(lens_array()).alias("lens"))
        .distinct()
    )


def root_requests(requests: DataFrame, month) -> DataFrame:
    return T.root_pages(requests, month)


def _h3_units(headers: Column, version: Column) -> tuple[Column, Column]:
    """(units, counted units) of a request for the HTTP/3 metric."""
    alt_svc = F.filter(headers, lambda h: h["name"] == F.lit("alt-svc"))
    units = F.greatest(F.coalesce(F.size(alt_svc), F.lit(0)), F.lit(1))

    def offers_h3(h):
        # Services are listed on the first line; a field "name = value" ends the list.
        fields = F.split(F.get(F.split(h["value"], r"[\n\r]", 2), F.lit(0)), ", ")
        ends = F.transform(fields, lambda f, i: F.when(
            (i > 0) & f.contains(" = ") & ~F.substring_index(f, " = ", 1).contains(" "), i))
        services = F.slice(fields, 1, F.coalesce(F.array_min(ends), F.size(fields)))
        return F.coalesce(F.exists(services, lambda f: f.contains("h3=") | f.contains("h3-29=")), F.lit(False))

    offered = F.coalesce(F.size(F.filter(alt_svc, offers_h3)), F.lit(0))
    uses_h3 = F.coalesce(version.isin("HTTP/3", "h3", "h3-29"), F.lit(False))
    return units, F.when(uses_h3, units).otherwise(offered)


# (metric, counted per request, units per request)
def request_rate_columns(summary_v: Column) -> list[tuple[str, Column, Column]]:
    version_text = J.lax_string(summary_v, "$.respHttpVersion")
    h3_units, h3_counted = _h3_units(F.col("response_headers"), version_text)
    return [
        ("pctHttps", F.coalesce(F.col("url").startswith("https"), F.lit(False)).cast("long"), F.lit(1)),
        ("h2", F.coalesce(J.string(summary_v, "$.respHttpVersion") == "HTTP/2", F.lit(False)).cast("long"),
         F.lit(1)),
        ("h3", h3_counted.cast("long"), h3_units.cast("long")),
    ]


def request_rates(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH, metrics=None,
                  lenses: DataFrame | None = None) -> DataFrame:
    """percent of requests (or header units) per crawl date, metric, client and lens.

    ``lenses`` may pass in the month's page key lenses when several jobs share them.
    """
    requests = root_requests(T.read(spark, data_dir, T.STAGING_REQUESTS), month)
    parsed = requests.select(*PAGE_KEY, "url", "response_headers", J.parse("summary").alias("summary_v"))
    named = [n for n in request_rate_columns(F.col("summary_v")) if metrics is None or n[0] in metrics]
    per_request = parsed.select(
        *PAGE_KEY,
        F.inline(F.array(*[
            F.named_struct(F.lit("metric"), F.lit(m), F.lit("num"), num, F.lit("den"), den)
            for m, num, den in named
        ])),
    )
    per_page = per_request.groupBy(*PAGE_KEY, "metric").agg(F.sum("num").alias("num"), F.sum("den").alias("den"))
    if lenses is None:
        lenses = page_key_lenses(T.read(spark, data_dir, T.STAGING_PAGES), month)
    joined = per_page.join(lenses, list(PAGE_KEY))
    out = joined.groupBy("date", "metric", "client", "lens").agg(
        round_half_away(F.sum("num") * 100.0 / F.sum("den"), 2).alias("percent")
    )
    return out.select("date", "metric", "client", "lens", "percent")


def https_request_rate(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Percent of root page requests whose URL is secure."""
    return request_rates(spark, data_dir, month, metrics=("pctHttps",))


def h2_request_rate(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Percent of root page requests served over HTTP/2."""
    return request_rates(spark, data_dir, month, metrics=("h2",))


def h3_request_rate(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Percent of root page request-header units using or offering HTTP/3."""
    return request_rates(spark, data_dir, month, metrics=("h3",))


def eval_js_bin(summary_payload: Column) -> Column:
    """Script evaluation time rounded half away from zero to 20 ms."""
    v = J.number(summary_payload, "$['_cpu.EvaluateScript']")
    return (F.round(v / 20).cast("long") * 20)


def eval_js_histogram(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH,
                      lenses: DataFrame | None = None) -> DataFrame:
    """Histogram of per-request script evaluation time in 20 ms bins."""
    requests = root_requests(T.read(spark, data_dir, T.STAGING_REQUESTS), month)
    binned = requests.select(*PAGE_KEY, eval_js_bin(J.parse("payload")).alias("bin")).where(F.col("bin") >= 0)
    per_page = binned.groupBy(*PAGE_KEY, "bin").agg(F.count(F.lit(1)).alias("n"))
    if lenses is None:
        lenses = page_key_lenses(T.read(spark, data_dir, T.STAGING_PAGES), month)
    joined = per_page.join(lenses, list(PAGE_KEY)).withColumn("metric", F.lit("evalJs"))
    hist = histogram(joined, ["date", "metric", "client", "lens"], "bin", weight=F.col("n"))
    return hist.select(*HISTOGRAM_COLUMNS)


# Reference SQL (DuckDB, tables as views under their names) of the default-month request rates.
_ROOT_REQUESTS_SQL = """
WITH roots AS (
  SELECT * FROM staging_pages
  WHERE date = DATE '2025-06-01' AND client IN ('desktop', 'mobile') AND is_root_page
), keyed AS (
  SELECT date, client, is_root_page, rank, page, 'all' AS lens FROM roots
  UNION ALL SELECT date, client, is_root_page, rank, page, 'top1k' FROM roots WHERE rank <= 1000
  UNION ALL SELECT date, client, is_root_page, rank, page, 'top10k' FROM roots WHERE rank <= 10000
  UNION ALL SELECT date, client, is_root_page, rank, page, 'top100k' FROM roots WHERE rank <= 100000
  UNION ALL SELECT date, client, is_root_page, rank, page, 'top1m' FROM roots WHERE rank <= 1000000
  UNION ALL SELECT date, client, is_root_page, rank, page, 'drupal' FROM roots
    WHERE list_contains(list_transform(technologies, lambda t: t.technology), 'Drupal')
  UNION ALL SELECT date, client, is_root_page, rank, page, 'magento' FROM roots
    WHERE list_contains(list_transform(technologies, lambda t: t.technology), 'Magento')
  UNION ALL SELECT date, client, is_root_page, rank, page, 'wordpress' FROM roots
    WHERE list_contains(list_transform(technologies, lambda t: t.technology), 'WordPress')
), page_lenses AS (
  SELECT DISTINCT * FROM keyed
), reqs AS (
  SELECT *, TRY_CAST(summary AS JSON) AS sj FROM staging_requests
  WHERE date = DATE '2025-06-01' AND client IN ('desktop', 'mobile') AND is_root_page
), joined AS (
  SELECT r.*, p.lens FROM reqs r JOIN page_lenses p USING (date, client, is_root_page, rank, page)
)
"""

HTTPS_REQUEST_RATE_SQL = _ROOT_REQUESTS_SQL + """
SELECT DATE '2025-06-01' AS date, 'pctHttps' AS metric, client, lens,
  round(100.0 * count_if(starts_with(url, 'https')) / count(*), 2) AS percent
FROM joined GROUP BY ALL
"""

H2_REQUEST_RATE_SQL = _ROOT_REQUESTS_SQL + """
SELECT DATE '2025-06-01' AS date, 'h2' AS metric, client, lens,
  round(100.0 * count_if(coalesce(json_type(sj, '$.respHttpVersion') = 'VARCHAR'
        AND json_extract_string(sj, '$.respHttpVersion') = 'HTTP/2', false)) / count(*), 2) AS percent
FROM joined GROUP BY ALL
"""

H3_REQUEST_RATE_SQL = _ROOT_REQUESTS_SQL + """
, units AS (
  SELECT client, lens,
    json_extract_string(sj, '$.respHttpVersion') IN ('HTTP/3', 'h3', 'h3-29') AS uses_h3,
    list_filter(coalesce(response_headers, []), lambda h: h.name = 'alt-svc') AS alt
  FROM joined
), per_unit AS (
  SELECT client, lens, uses_h3, unnest(CASE WHEN len(alt) = 0 THEN [NULL] ELSE list_transform(alt, lambda h: h.value) END)
    AS v
  FROM units
), cleaned AS (
  SELECT client, lens, uses_h3,
    string_split(string_split(replace(v, chr(13), chr(10)), chr(10))[1], ', ') AS fields,
    list_min(list_filter(range(2, len(fields) + 1), lambda i: contains(fields[i], ' = ')
      AND NOT contains(string_split(fields[i], ' = ')[1], ' '))) AS ends,
    len(list_filter(fields[1:coalesce(ends - 1, len(fields))], lambda f: contains(f, 'h3=') OR contains(f, 'h3-29='))) > 0
      AS offers
  FROM per_unit
)
SELECT DATE '2025-06-01' AS date, 'h3' AS metric, client, lens,
  round(100.0 * count_if(coalesce(uses_h3, false) OR coalesce(offers, false))
        / count(*), 2) AS percent
FROM cleaned GROUP BY ALL
"""

EVAL_JS_HISTOGRAM_SQL = _ROOT_REQUESTS_SQL + """
, vals AS (
  SELECT client, lens, TRY_CAST(payload AS JSON) AS pj FROM joined
), binned AS (
  SELECT client, lens,
    CAST(round(CASE WHEN json_type(pj, '$."_cpu.EvaluateScript"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
               THEN TRY_CAST(json_extract(pj, '$."_cpu.EvaluateScript"') AS DOUBLE) END / 20) AS BIGINT) * 20 AS bin
  FROM vals
), counted AS (
  SELECT client, lens, bin, count(*) AS volume FROM binned WHERE bin >= 0 GROUP BY ALL
), shares AS (
  SELECT *, volume / sum(volume) OVER (PARTITION BY client, lens) AS pdf FROM counted
)
SELECT DATE '2025-06-01' AS date, 'evalJs' AS metric, client, lens, bin, volume, pdf,
  sum(pdf) OVER (PARTITION BY client, lens ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cdf
FROM shares
"""
