"""The monthly crawl load and the tables derived from it.

Loading a month takes the staged rows of one crawl date for the two known
clients, repairs technologies on pages, and replaces that month's partition
of the published ``pages``, ``requests`` and ``parsed_css`` tables. The
same transformations, applied to every staged date, define the published
view the latest-crawl and snapshot jobs read (``loaded_*``).
"""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.functions import json as J
from crawlstat.operators import analyses as A
from crawlstat.operators import quality as Q
from crawlstat.operators.repair import repair_technologies as repair
from crawlstat.session import materialize
from crawlstat.sources import tables as T
from crawlstat.sources.storage import Warehouse, default_warehouse

DEFAULT_MONTH = dt.date(2025, 6, 1)
DEFAULT_TODAY = dt.date(2025, 6, 20)

# Bounds of the latest-crawl views: dates in [LATEST_FROM, LATEST_UNTIL), at most LATEST_MAX_AGE days old.
LATEST_FROM = dt.date(2025, 1, 1)
LATEST_UNTIL = dt.date(2099, 1, 1)
LATEST_MAX_AGE_DAYS = 61

# Development snapshots keep rank buckets up to this bound.
SAMPLE_MAX_RANK = 10000

PAGES, REQUESTS, PARSED_CSS = "crawl/pages", "crawl/requests", "crawl/parsed_css"

PAGE_COLUMNS = ("date", "client", "page", "is_root_page", "root_page", "rank", "wptid", "payload", "summary",
                "custom_metrics", "lighthouse", "features", "technologies", "metadata")
REQUEST_COLUMNS = ("date", "client", "page", "is_root_page", "root_page", "rank", "url", "is_main_document",
                   "type", "index", "payload", "summary", "request_headers", "response_headers", "response_body")
# Columns that a stored month is ordered by.
CLUSTERED = ("client", "is_root_page", "rank")
CSS_COLUMNS = ("date", "client", "page", "is_root_page", "root_page", "rank", "url", "css")


def custom_metrics_map(custom_metrics) -> F.Column:
    """The custom metrics struct as a map from its 20 field names to their texts; a null struct gives null."""
    pairs = []
    for name in T.CUSTOM_METRIC_FIELDS:
        pairs += [F.lit(name), custom_metrics[name]]
    return F.when(custom_metrics.isNotNull(), F.create_map(*pairs))


def load_pages(staging: DataFrame, catalog: DataFrame) -> DataFrame:
    """Published form of staged pages: known clients, repaired technologies, custom metrics as a map."""
    rows = staging.where(T.known_client())
    repaired = repair(rows, catalog).drop("affected")
    return repaired.withColumn("custom_metrics", custom_metrics_map(F.col("custom_metrics"))).select(*PAGE_COLUMNS)


def load_requests(staging: DataFrame) -> DataFrame:
    """Published form of staged requests: known clients with a root flag and a rank."""
    return staging.where(T.known_client() & F.col("is_root_page").isNotNull() & F.col("rank").isNotNull()).select(
        *REQUEST_COLUMNS)


def load_parsed_css(staging: DataFrame) -> DataFrame:
    """Published form of staged stylesheets: known clients, values unchanged."""
    return staging.where(T.known_client()).select(*CSS_COLUMNS)


def loaded_pages(spark: SparkSession, data_dir: str, *months) -> DataFrame:
    """Loaded pages of the given months.

    The repair scans the staged pages twice, so the months are chosen before it, for both scans.
    """
    staging = T.read(spark, data_dir, T.STAGING_PAGES).where(F.col("date").isin(*map(T.as_date, months)))
    return load_pages(staging, T.read(spark, data_dir, T.TECHNOLOGY_CATALOG))


def loaded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_requests(T.read(spark, data_dir, T.STAGING_REQUESTS))


def loaded_parsed_css(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_parsed_css(T.read(spark, data_dir, T.STAGING_PARSED_CSS))


def _month(df: DataFrame, month) -> DataFrame:
    return df.where(F.col("date") == F.lit(T.as_date(month)))


# Gates --------------------------------------------------------------------------------------------

def check_corrupt_technologies(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH,
                               threshold: int = 200) -> DataFrame:
    """Fails (one row) when more than ``threshold`` staged pages of the month carry corrupt technologies."""
    pages = _month(T.read(spark, data_dir, T.STAGING_PAGES), month)
    return Q.check_corrupt_technologies(pages, T.read(spark, data_dir, T.TECHNOLOGY_CATALOG),
                                        T.read(spark, data_dir, T.CATEGORY_CATALOG), threshold)


def check_pages_per_client(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH,
                           floor: int = 20_000_000) -> DataFrame:
    """Expected clients whose staged month has fewer distinct pages than ``floor``."""
    return Q.check_pages_per_client(_month(T.read(spark, data_dir, T.STAGING_PAGES), month), floor)


def repair_technologies(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Staged pages of the month with technologies repaired against the catalog."""
    pages = T.crawl_month(T.read(spark, data_dir, T.STAGING_PAGES), month)
    out = repair(pages, T.read(spark, data_dir, T.TECHNOLOGY_CATALOG))
    return out.select("date", "client", "page", "affected", "technologies")


# Month loads --------------------------------------------------------------------------------------

def _load_month(spark, loaded: DataFrame, table: str, month, warehouse: Warehouse | None) -> DataFrame:
    """Replace the month and return its rows as computed, not as a read of files that a rerun replaces.

    The month is stored in order of ``CLUSTERED``, so that readers of one client, of root pages or of popular
    sites skip most of its files and row groups. Pages spread the many rows of one rank over several files.
    """
    wh = warehouse or Warehouse(default_warehouse(spark))
    rows = _month(loaded, month)
    wh.replace_partition(rows.repartitionByRange(*CLUSTERED, "page").sortWithinPartitions(*CLUSTERED, "page"), table, month)
    return rows


def ingest_pages_month(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH, warehouse: Warehouse | None = None,
                       corrupt_threshold: int | None = None, pages_floor: int | None = None) -> DataFrame:
    """Replace month ``month`` of the published pages table and return its rows.

    With ``corrupt_threshold`` or ``pages_floor``, the load first runs that gate
    and stops with an error if the gate returns rows.
    """
    if corrupt_threshold is not None and not check_corrupt_technologies(spark, data_dir, month, corrupt_threshold).isEmpty():
        raise ValueError(f"{month}: too many pages carry corrupt technologies")
    if pages_floor is not None and not check_pages_per_client(spark, data_dir, month, pages_floor).isEmpty():
        raise ValueError(f"{month}: a client has too few pages")
    return _load_month(spark, loaded_pages(spark, data_dir, month), PAGES, month, warehouse)


def ingest_requests_month(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Replace month ``month`` of the published requests table and return its rows."""
    return _load_month(spark, loaded_requests(spark, data_dir), REQUESTS, month, warehouse)


def ingest_parsed_css_month(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Replace month ``month`` of the published stylesheet table and return its rows."""
    return _load_month(spark, loaded_parsed_css(spark, data_dir), PARSED_CSS, month, warehouse)


def _css_sizes(css: pa.Array) -> pa.Array:
    """Rules, selectors and declarations of each stylesheet, at any depth within its list of rules."""
    out = []
    for text in css:
        counts = {"rules": 0, "selectors": 0, "declarations": 0}
        try:
            sheet = json.loads(text.as_py() or "null")
            todo = [sheet["stylesheet"]["rules"]]
        except (ValueError, LookupError, TypeError, RecursionError):
            todo = []
        while todo:
            node = todo.pop()
            if isinstance(node, dict):
                if node.get("type") == "rule":
                    counts["rules"] += 1
                    own = node.get("selectors")
                    counts["selectors"] += len(own) if isinstance(own, list) else 0
                elif node.get("type") == "declaration":
                    counts["declarations"] += 1
                todo.extend(node.values())
            elif isinstance(node, list):
                todo.extend(node)
        out.append(counts)
    return pa.array(out, pa.struct([(k, pa.int64()) for k in ("rules", "selectors", "declarations")]))


def parsed_css_rules(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """How much CSS each page of the month carries: stylesheets, rules, selectors and declarations.

    Blocks nest to any depth, which no path expression follows, so a small function counts them.
    """
    sizes = F.arrow_udf(_css_sizes, "struct<rules: long, selectors: long, declarations: long>")
    rows = _month(loaded_parsed_css(spark, data_dir), month).select("date", "client", "page", sizes("css").alias("n"))
    return rows.groupBy("date", "client", "page").agg(
        F.count("*").alias("stylesheets"), *(F.sum(f"n.{k}").alias(k) for k in ("rules", "selectors", "declarations")))


# Latest-crawl views -------------------------------------------------------------------------------

def latest_date(published: DataFrame, today=DEFAULT_TODAY) -> dt.date | None:
    """The greatest date in [2025-01-01, 2099-01-01) not after ``today``, if at most 61 days old."""
    today = T.as_date(today)
    window = published.where(
        (F.col("date") >= F.lit(LATEST_FROM)) & (F.col("date") < F.lit(LATEST_UNTIL)) & (F.col("date") <= F.lit(today)))
    return window.where(F.col("date") >= F.lit(today - dt.timedelta(days=LATEST_MAX_AGE_DAYS))).agg(F.max("date")).first()[0]


def latest(published: DataFrame, today=DEFAULT_TODAY) -> DataFrame:
    """Rows of the latest date. It is fetched first, so that the wide scan reads one month only."""
    return published.where(F.col("date") == F.lit(latest_date(published, today)).cast("date"))


def latest_pages(spark: SparkSession, data_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    """Published pages of the most recent crawl date, if recent enough."""
    newest = latest_date(T.read(spark, data_dir, T.STAGING_PAGES).where(T.known_client()), today)
    return loaded_pages(spark, data_dir, *([newest] if newest else []))


def latest_requests(spark: SparkSession, data_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    """Published requests of the most recent crawl date, if recent enough."""
    return latest(loaded_requests(spark, data_dir), today)


def latest_parsed_css(spark: SparkSession, data_dir: str, today=DEFAULT_TODAY) -> DataFrame:
    """Published stylesheets of the most recent crawl date, if recent enough."""
    return latest(loaded_parsed_css(spark, data_dir), today)


# Snapshots ----------------------------------------------------------------------------------------

def _snapshot(spark, df: DataFrame, table: str, warehouse: Warehouse | None) -> DataFrame:
    wh = warehouse or Warehouse(default_warehouse(spark))
    wh.overwrite(df, table)
    return df


def _top_rank(df: DataFrame, month) -> DataFrame:
    return _month(df, month).where(F.col("rank").isNotNull() & (F.col("rank") <= SAMPLE_MAX_RANK))


def top_rank_sample_pages(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH,
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Snapshot of the month's published pages with rank bucket at most 10000."""
    return _snapshot(spark, _top_rank(loaded_pages(spark, data_dir, month), month), "sample_data/pages_10k", warehouse)


def top_rank_sample_requests(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH,
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Snapshot of the month's published requests with rank bucket at most 10000."""
    return _snapshot(spark, _top_rank(loaded_requests(spark, data_dir), month), "sample_data/requests_10k",
                     warehouse)


def top_rank_sample_parsed_css(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH,
                               warehouse: Warehouse | None = None) -> DataFrame:
    """Snapshot of the month's published stylesheets with rank bucket at most 10000."""
    return _snapshot(spark, _top_rank(loaded_parsed_css(spark, data_dir), month), "sample_data/parsed_css_10k",
                     warehouse)


def valid_json_text(text) -> F.Column:
    """The text when it is valid JSON, else the text ``null``."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(J.is_valid(col), col).otherwise(F.lit("null"))


def pages_text_columns(pages: DataFrame) -> DataFrame:
    pairs = []
    for name in T.CUSTOM_METRIC_FIELDS:
        pairs += [F.lit(name), valid_json_text(F.element_at("custom_metrics", F.lit(name)))]
    return pages.select(
        *[valid_json_text(c).alias(c) if c in ("payload", "summary", "lighthouse", "metadata")
          else (F.create_map(*pairs).alias(c) if c == "custom_metrics" else F.col(c))
          for c in PAGE_COLUMNS])


def pages_as_text(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH,
                  warehouse: Warehouse | None = None) -> DataFrame:
    """Snapshot of the month's published pages with every JSON document as JSON text."""
    df = pages_text_columns(loaded_pages(spark, data_dir, month))
    return _snapshot(spark, df, "f1/pages_latest", warehouse)


def requests_text_columns(requests: DataFrame) -> DataFrame:
    return requests.select(*[valid_json_text(c).alias(c) if c in ("payload", "summary") else F.col(c)
                             for c in REQUEST_COLUMNS])


def requests_as_text(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Snapshot of the month's published requests with payload and summary as JSON text."""
    df = requests_text_columns(_month(loaded_requests(spark, data_dir), month))
    return _snapshot(spark, df, "f1/requests_latest", warehouse)


# Derived analyses ---------------------------------------------------------------------------------

def feature_usage_frame(pages: DataFrame, month) -> DataFrame:
    roots = _month(pages, month).where(F.col("is_root_page"))
    return A.feature_usage(roots).select(F.lit(T.as_date(month)).alias("date"), "*")


def feature_usage(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Browser feature usage among root pages per client and cumulative rank bucket."""
    return feature_usage_frame(loaded_pages(spark, data_dir, month), month)


def technology_churn_frame(pages: DataFrame, catalog: DataFrame, month) -> DataFrame:
    prev = _month(pages, T.previous_month(month))
    cur = _month(pages, month)
    return A.technology_churn(prev, cur, catalog).select(F.lit(T.as_date(month)).alias("date"), "*")


def technology_churn(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH) -> DataFrame:
    """Origins that adopted, dropped or kept each technology since the previous crawl month."""
    return technology_churn_frame(loaded_pages(spark, data_dir, month, T.previous_month(month)), T.read(spark, data_dir, T.TECHNOLOGY_CATALOG),
                                  month)


def hash_list_frame(requests: DataFrame, month, threshold: int) -> DataFrame:
    # The type is tested before any payload is parsed.
    rows = _month(requests, month).where(F.col("type").isin(*A.SHARED_TYPES)).select(
        "url", "type", "rank",
        J.string(J.parse("payload"), "$._body_hash").alias("body_hash"),
        J.string(J.parse("summary"), "$.method").alias("method"),
    )
    return A.shared_resource_hashes(rows, threshold)


def shared_resource_hashes(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH, threshold: int = 100) -> DataFrame:
    """Script, style, font and wasm bodies served identically by many hosts, by weighted score."""
    return hash_list_frame(loaded_requests(spark, data_dir), month, threshold)


def element_popularity_frame(pages: DataFrame, month, floor: int) -> DataFrame:
    rows = _month(pages, month).select(
        "client", "page", "root_page", F.element_at("custom_metrics", F.lit("element_count")).alias("element_count"))
    return A.element_popularity(rows, floor).select(F.lit(T.as_date(month)).alias("date"), "*")


def element_popularity(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH, floor: int = 10) -> DataFrame:
    """HTML element popularity across origins per client."""
    return element_popularity_frame(loaded_pages(spark, data_dir, month), month, floor)


# Exports and the whole monthly job ----------------------------------------------------------------

def export_hash_list_csv(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH, threshold: int = 100,
                         root: str | None = None) -> DataFrame:
    """Write the month's shared resource hash list as ``reports/public_hash_list.csv`` and read it back."""
    from crawlstat.sources import exports as X

    root = root or X.default_export_root(spark)
    rows = hash_list_frame(loaded_requests(spark, data_dir), month, threshold)
    path = X.write_single_csv(spark, rows, f"{root}/reports", "public_hash_list.csv")
    back = spark.read.options(**X.CSV_OPTIONS).schema(
        "body_hash string, type string, num_origins bigint, traffic_weighted_score double, sample_url string"
    ).csv(path)
    back = materialize(back)  # a later export replaces the file
    return back.select(F.lit("reports/public_hash_list.csv").alias("path"), "*")


def element_popularity_document(rows: DataFrame, month) -> DataFrame:
    """One (path, body) document: the popularity rows as a JSON array, pct descending then client."""
    item = F.struct((-F.col("pct")).alias("o1"), F.col("client").alias("o2"), F.col("element").alias("o3"),
                    F.to_json(F.struct("client", "element", "pages", "total", "pct", "sample_urls")).alias("j"))
    doc = rows.agg(F.array_sort(F.collect_list(item)).alias("items"))
    path = f"reports/{T.as_date(month).strftime('%Y_%m_%d')}/htmlElementPopularity.json"
    return doc.select(F.lit(path).alias("path"), F.concat(
        F.lit("["), F.coalesce(F.array_join(F.transform("items", lambda i: i["j"]), ","), F.lit("")), F.lit("]")
    ).alias("body"))


def export_element_popularity_json(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH, floor: int = 10,
                                   root: str | None = None) -> DataFrame:
    """Write the month's element popularity as one dated JSON file; returns (path, body)."""
    from crawlstat.sources import exports as X

    rows = element_popularity_frame(loaded_pages(spark, data_dir, month), month, floor)
    doc = element_popularity_document(rows, month)
    X.write_documents(doc, root or X.default_export_root(spark))
    return doc


def crawl_month_load(spark: SparkSession, data_dir: str, month=DEFAULT_MONTH, corrupt_threshold: int = 200,
                     pages_floor: int = 20_000_000, hash_threshold: int = 100, element_floor: int = 10,
                     warehouse: Warehouse | None = None) -> DataFrame:
    """Gate, load and repair the crawl month, then build the derived tables and exports.

    Returns (table, client, rows): failing gates with their violation rows, or
    rows written for the month per loaded table and client.
    """
    from crawlstat.sources import exports as X

    wh = warehouse or Warehouse(default_warehouse(spark))
    gates = [
        ("check_corrupt_technologies", check_corrupt_technologies(spark, data_dir, month, corrupt_threshold)),
        ("check_pages_per_client", check_pages_per_client(spark, data_dir, month, pages_floor)),
    ]
    failing = [(name, df.count()) for name, df in gates]
    failing = [(name, n) for name, n in failing if n > 0]
    if failing:
        return spark.createDataFrame([(name, None, n) for name, n in failing], "table string, client string, rows bigint")

    for load in (ingest_pages_month, ingest_requests_month, ingest_parsed_css_month):
        load(spark, data_dir, month, wh)

    published_pages = wh.read(spark, PAGES)
    published_requests = wh.read(spark, REQUESTS)
    catalog = T.read(spark, data_dir, T.TECHNOLOGY_CATALOG)
    wh.replace_partition(feature_usage_frame(published_pages, month), "blink_features/usage", month)
    wh.replace_partition(technology_churn_frame(published_pages, catalog, month), "wappalyzer/tech_detections", month)
    hashes = hash_list_frame(published_requests, month, hash_threshold)
    wh.overwrite(hashes, "performance/public_hash_list")
    elements = element_popularity_frame(published_pages, month, element_floor)
    wh.replace_partition(elements, "reports/html_elements_popularity", month)

    month_pages = _month(published_pages, month)
    month_requests = _month(published_requests, month)
    wh.overwrite(_top_rank(month_pages, month), "sample_data/pages_10k")
    wh.overwrite(_top_rank(month_requests, month), "sample_data/requests_10k")
    wh.overwrite(_top_rank(_month(wh.read(spark, PARSED_CSS), month), month), "sample_data/parsed_css_10k")
    wh.overwrite(pages_text_columns(month_pages), "f1/pages_latest")
    wh.overwrite(requests_text_columns(month_requests), "f1/requests_latest")

    root = X.default_export_root(spark)
    X.write_single_csv(spark, wh.read_snapshot(spark, "performance/public_hash_list").orderBy(
        F.col("traffic_weighted_score").desc(), "body_hash", "type"), f"{root}/reports", "public_hash_list.csv")
    X.write_documents(element_popularity_document(
        wh.read_partition(spark, "reports/html_elements_popularity", month), month), root)

    counts = [wh.read_partition(spark, table, month).groupBy("client").count().withColumn("table", F.lit(name))
              for name, table in (("pages", PAGES), ("requests", REQUESTS), ("parsed_css", PARSED_CSS))]
    written = counts[0].unionByName(counts[1]).unionByName(counts[2])
    expected = spark.range(1).select(
        F.explode(F.array(*[F.lit(t) for t in ("pages", "requests", "parsed_css")])).alias("table")).select(
        "table", F.explode(F.array(*[F.lit(c) for c in T.CLIENTS])).alias("client"))
    return materialize(expected.join(written, ["table", "client"], "left").select(
        "table", "client", F.coalesce("count", F.lit(0)).alias("rows")))


# Reference SQL (DuckDB) of the default-month page-count gate.
PAGES_PER_CLIENT_CHECK_SQL = """
SELECT c.client, coalesce(n.cnt, 0) AS cnt_pages
FROM (VALUES ('desktop'), ('mobile')) AS c(client)
LEFT JOIN (SELECT client, count(DISTINCT page) AS cnt FROM staging_pages
           WHERE date = DATE '2025-06-01' GROUP BY client) AS n USING (client)
WHERE coalesce(n.cnt, 0) < 20000000
"""


# Reference SQL (DuckDB, tables as views under their names) of default-month analyses.

TECHNOLOGY_CHURN_SQL = """
WITH entries AS (
  SELECT date, root_page AS origin, unnest(technologies) AS t FROM staging_pages
  WHERE date IN (DATE '2025-05-01', DATE '2025-06-01') AND client IN ('desktop', 'mobile')
), det AS (
  SELECT DISTINCT origin, t.technology AS technology, date FROM entries
  WHERE t.technology IN (SELECT name FROM technology_catalog)
), pairs AS (
  SELECT origin, technology, bool_or(date = DATE '2025-05-01') AS in_p, bool_or(date = DATE '2025-06-01') AS in_m
  FROM det GROUP BY ALL
), origins AS (
  SELECT origin, bool_or(in_p) AS op, bool_or(in_m) AS om FROM pairs GROUP BY origin
), cls AS (
  SELECT p.technology, p.origin,
    p.in_p AND p.in_m AS persisted,
    p.in_m AND NOT p.in_p AND o.op AS adopted_existing,
    p.in_m AND NOT o.op AS adopted_new,
    p.in_p AND NOT p.in_m AND o.om AS deprecated_existing,
    p.in_p AND NOT o.om AS deprecated_gone
  FROM pairs p JOIN origins o USING (origin)
), techs AS (
  SELECT technology FROM pairs UNION SELECT name FROM technology_catalog
), counts AS (
  SELECT technology, count_if(persisted) AS p, count_if(adopted_existing) AS ae, count_if(adopted_new) AS an,
    count_if(deprecated_existing) AS de, count_if(deprecated_gone) AS dg
  FROM cls GROUP BY technology
), s_ae AS (
  SELECT technology, string_agg(origin, ',' ORDER BY origin) AS s FROM (
    SELECT technology, origin, row_number() OVER (PARTITION BY technology ORDER BY origin) AS rn
    FROM cls WHERE adopted_existing) WHERE rn <= 5 GROUP BY technology
), s_de AS (
  SELECT technology, string_agg(origin, ',' ORDER BY origin) AS s FROM (
    SELECT technology, origin, row_number() OVER (PARTITION BY technology ORDER BY origin) AS rn
    FROM cls WHERE deprecated_existing) WHERE rn <= 5 GROUP BY technology
)
SELECT DATE '2025-06-01' AS date, t.technology,
  coalesce(c.p, 0) AS total_origins_persisted, coalesce(c.ae, 0) AS total_origins_adopted_existing,
  coalesce(c.an, 0) AS total_origins_adopted_new, -coalesce(c.de, 0) AS total_origins_deprecated_existing,
  -coalesce(c.dg, 0) AS total_origins_deprecated_gone,
  coalesce(a.s, '') AS sample_origins_adopted_existing, coalesce(d.s, '') AS sample_origins_deprecated_existing
FROM techs t LEFT JOIN counts c USING (technology) LEFT JOIN s_ae a USING (technology)
LEFT JOIN s_de d USING (technology)
"""

ELEMENT_POPULARITY_SQL = """
WITH pages AS (
  SELECT client, page, root_page, TRY_CAST(custom_metrics.element_count AS JSON) AS ec FROM staging_pages
  WHERE date = DATE '2025-06-01' AND client IN ('desktop', 'mobile')
), el AS (
  SELECT client, page, root_page, unnest(json_keys(ec)) AS element FROM pages WHERE json_type(ec) = 'OBJECT'
), tot AS (
  SELECT client, count(DISTINCT root_page) AS total FROM pages GROUP BY client
), agg AS (
  SELECT client, element, count(DISTINCT root_page) AS pages FROM el GROUP BY ALL
), samp AS (
  SELECT client, element, string_agg(page, ' ' ORDER BY page) AS sample_urls FROM (
    SELECT client, element, page, row_number() OVER (PARTITION BY client, element ORDER BY page) AS rn
    FROM (SELECT DISTINCT client, element, page FROM el)) WHERE rn <= 5 GROUP BY ALL
)
SELECT DATE '2025-06-01' AS date, a.client, a.element, a.pages, t.total, a.pages / t.total AS pct, s.sample_urls
FROM agg a JOIN tot t USING (client) LEFT JOIN samp s USING (client, element)
WHERE a.pages >= 10
"""

FEATURE_USAGE_SQL = """
WITH roots AS (
  SELECT client, page, rank, features FROM staging_pages
  WHERE date = DATE '2025-06-01' AND client IN ('desktop', 'mobile') AND is_root_page AND rank IS NOT NULL
), buckets AS (
  SELECT DISTINCT rank AS bucket FROM roots
), occ AS (
  SELECT client, page, rank, f.id AS id, f.feature AS feature, f.type AS type
  FROM (SELECT client, page, rank, unnest(features) AS f FROM roots)
), num AS (
  SELECT o.client, b.bucket, o.id, o.feature, o.type, count(DISTINCT o.page) AS num_urls,
    list(o.page ORDER BY o.rank, o.page)[1:100] AS sample_urls
  FROM occ o JOIN buckets b ON o.rank <= b.bucket GROUP BY ALL
), tot AS (
  SELECT r.client, b.bucket, count(DISTINCT r.page) AS total_urls
  FROM roots r JOIN buckets b ON r.rank <= b.bucket GROUP BY ALL
)
SELECT DATE '2025-06-01' AS date, n.client, n.bucket AS rank, n.id, n.feature, n.type, n.num_urls, t.total_urls,
  n.num_urls / t.total_urls AS pct_urls, n.sample_urls
FROM num n JOIN tot t USING (client, bucket)
"""

CORRUPT_TECHNOLOGIES_CHECK_SQL = """
WITH cats AS (
  SELECT list(name) AS names FROM category_catalog
), entries AS (
  SELECT page, unnest(technologies) AS t FROM staging_pages WHERE date = DATE '2025-06-01'
), bad AS (
  SELECT DISTINCT page FROM entries CROSS JOIN cats
  WHERE t IS NOT NULL AND (
    (t.technology IS NOT NULL AND t.technology NOT IN (SELECT name FROM technology_catalog))
    OR len(list_filter(t.categories, lambda c: c IS NOT NULL AND NOT list_contains(names, c))) > 0
    OR len(t.categories) = 0)
)
SELECT count(*) AS cnt_pages FROM bad HAVING count(*) > 200
"""

# The same count with no threshold, for checking the count itself.
CORRUPT_TECHNOLOGY_PAGES_SQL = CORRUPT_TECHNOLOGIES_CHECK_SQL.replace("HAVING count(*) > 200", "")


REPAIR_TECHNOLOGIES_SQL = """
WITH cat AS (
  SELECT map_from_entries(list({'k': name, 'v': categories})) AS m FROM technology_catalog
), rows AS (
  SELECT date, client, page, technologies FROM staging_pages
  WHERE date = DATE '2025-06-01' AND client IN ('desktop', 'mobile')
), flagged AS (
  SELECT date, client, page, technologies, m,
    coalesce(list_bool_or(list_transform(technologies, lambda t: t.technology IS NOT NULL AND (
      NOT map_contains(m, t.technology)
      OR coalesce(list_bool_or(list_transform(t.categories,
           lambda c: c IS NOT NULL AND NOT coalesce(list_contains(m[t.technology], c), false))), false)))), false)
      AS affected
  FROM rows CROSS JOIN cat
)
SELECT date, client, page, affected,
  CASE WHEN affected THEN list_transform(
         list_filter(technologies, lambda t: t IS NOT NULL AND t.technology IS NOT NULL AND map_contains(m, t.technology)),
         lambda t: {'technology': t.technology, 'categories': m[t.technology], 'info': t.info})
       ELSE technologies END AS technologies
FROM flagged
"""

SHARED_RESOURCE_HASHES_SQL = """
WITH reqs AS (
  SELECT url, type, rank, TRY_CAST(payload AS JSON) AS pj, TRY_CAST(summary AS JSON) AS sj FROM staging_requests
  WHERE date = DATE '2025-06-01' AND client IN ('desktop', 'mobile') AND is_root_page IS NOT NULL AND rank IS NOT NULL
), eligible AS (
  SELECT json_extract_string(pj, '$._body_hash') AS body_hash, type, rank, url,
    lower(regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)', 1)) AS host
  FROM reqs
  WHERE json_type(pj, '$._body_hash') = 'VARCHAR' AND type IN ('script', 'css', 'font', 'wasm')
    AND json_type(sj, '$.method') = 'VARCHAR' AND json_extract_string(sj, '$.method') = 'GET'
), per_host AS (
  SELECT body_hash, type, host, min(rank) AS min_rank, min(url) AS url FROM eligible GROUP BY ALL
)
SELECT body_hash, type, count(*) AS num_origins, coalesce(sum(100000.0 / min_rank), 0) AS traffic_weighted_score,
  min(url) AS sample_url
FROM per_host GROUP BY ALL HAVING count(*) >= 100
"""

INGEST_REQUESTS_MONTH_SQL = """
SELECT date, client, page, is_root_page, root_page, rank, url, is_main_document, type, "index", payload, summary,
  request_headers, response_headers, response_body
FROM staging_requests
WHERE date = DATE '2025-06-01' AND client IN ('desktop', 'mobile') AND is_root_page IS NOT NULL AND rank IS NOT NULL
"""

INGEST_PARSED_CSS_MONTH_SQL = """
SELECT date, client, page, is_root_page, root_page, rank, url, css FROM staging_parsed_css
WHERE date = DATE '2025-06-01' AND client IN ('desktop', 'mobile')
"""

TOP_RANK_SAMPLE_REQUESTS_SQL = INGEST_REQUESTS_MONTH_SQL + "  AND rank <= 10000\n"

TOP_RANK_SAMPLE_PARSED_CSS_SQL = INGEST_PARSED_CSS_MONTH_SQL + "  AND rank <= 10000\n"

LATEST_REQUESTS_SQL = """
WITH loaded AS (
  SELECT date, client, page, is_root_page, root_page, rank, url, is_main_document, type, "index", payload, summary,
    request_headers, response_headers, response_body
  FROM staging_requests WHERE client IN ('desktop', 'mobile') AND is_root_page IS NOT NULL AND rank IS NOT NULL
), newest AS (
  SELECT max(date) AS d FROM loaded
  WHERE date >= DATE '2025-01-01' AND date < DATE '2099-01-01' AND date <= DATE '2025-06-20'
)
SELECT loaded.* FROM loaded, newest WHERE loaded.date = newest.d AND newest.d >= DATE '2025-06-20' - INTERVAL 61 DAY
"""

LATEST_PARSED_CSS_SQL = """
WITH loaded AS (
  SELECT date, client, page, is_root_page, root_page, rank, url, css FROM staging_parsed_css
  WHERE client IN ('desktop', 'mobile')
), newest AS (
  SELECT max(date) AS d FROM loaded
  WHERE date >= DATE '2025-01-01' AND date < DATE '2099-01-01' AND date <= DATE '2025-06-20'
)
SELECT loaded.* FROM loaded, newest WHERE loaded.date = newest.d AND newest.d >= DATE '2025-06-20' - INTERVAL 61 DAY
"""

REQUESTS_AS_TEXT_SQL = """
SELECT date, client, page, is_root_page, root_page, rank, url, is_main_document, type, "index",
  CASE WHEN json_valid(payload) THEN payload ELSE 'null' END AS payload,
  CASE WHEN json_valid(summary) THEN summary ELSE 'null' END AS summary,
  request_headers, response_headers, response_body
FROM staging_requests
WHERE date = DATE '2025-06-01' AND client IN ('desktop', 'mobile') AND is_root_page IS NOT NULL AND rank IS NOT NULL
"""

_CUSTOM_METRIC_ENTRIES_SQL = ", ".join(
    f"{{'k': '{name}', 'v': custom_metrics.{name}}}" for name in T.CUSTOM_METRIC_FIELDS)
_CUSTOM_METRIC_TEXT_ENTRIES_SQL = ", ".join(
    f"{{'k': '{name}', 'v': CASE WHEN json_valid(custom_metrics.{name}) THEN custom_metrics.{name} ELSE 'null' END}}"
    for name in T.CUSTOM_METRIC_FIELDS)

_LOADED_PAGES_SQL = """
WITH cat AS (
  SELECT map_from_entries(list({'k': name, 'v': categories})) AS m FROM technology_catalog
), flagged AS (
  SELECT p.*, cat.m,
    coalesce(list_bool_or(list_transform(technologies, lambda t: t.technology IS NOT NULL AND (
      NOT map_contains(m, t.technology)
      OR coalesce(list_bool_or(list_transform(t.categories,
           lambda c: c IS NOT NULL AND NOT coalesce(list_contains(m[t.technology], c), false))), false)))), false)
      AS affected
  FROM staging_pages p CROSS JOIN cat WHERE client IN ('desktop', 'mobile')
), loaded AS (
  SELECT date, client, page, is_root_page, root_page, rank, wptid, payload, summary,
    CASE WHEN custom_metrics IS NULL THEN NULL ELSE map_from_entries([""" + _CUSTOM_METRIC_ENTRIES_SQL + """]) END
      AS custom_metrics,
    lighthouse, features,
    CASE WHEN affected THEN list_transform(
           list_filter(technologies, lambda t: t IS NOT NULL AND t.technology IS NOT NULL AND map_contains(m, t.technology)),
           lambda t: {'technology': t.technology, 'categories': m[t.technology], 'info': t.info})
         ELSE technologies END AS technologies,
    metadata,
    map_from_entries([""" + _CUSTOM_METRIC_TEXT_ENTRIES_SQL + """]) AS custom_metrics_text
  FROM flagged
)
"""

_PAGE_COLUMNS_SQL = ("date, client, page, is_root_page, root_page, rank, wptid, payload, summary, custom_metrics, "
                     "lighthouse, features, technologies, metadata")

INGEST_PAGES_MONTH_SQL = _LOADED_PAGES_SQL + f"""
SELECT {_PAGE_COLUMNS_SQL} FROM loaded WHERE date = DATE '2025-06-01'
"""

TOP_RANK_SAMPLE_PAGES_SQL = INGEST_PAGES_MONTH_SQL + "  AND rank <= 10000\n"

LATEST_PAGES_SQL = _LOADED_PAGES_SQL + f"""
, newest AS (
  SELECT max(date) AS d FROM loaded
  WHERE date >= DATE '2025-01-01' AND date < DATE '2099-01-01' AND date <= DATE '2025-06-20'
)
SELECT {_PAGE_COLUMNS_SQL} FROM loaded, newest
WHERE loaded.date = newest.d AND newest.d >= DATE '2025-06-20' - INTERVAL 61 DAY
"""

PAGES_AS_TEXT_SQL = _LOADED_PAGES_SQL + """
SELECT date, client, page, is_root_page, root_page, rank, wptid,
  CASE WHEN json_valid(payload) THEN payload ELSE 'null' END AS payload,
  CASE WHEN json_valid(summary) THEN summary ELSE 'null' END AS summary,
  custom_metrics_text AS custom_metrics,
  CASE WHEN json_valid(lighthouse) THEN lighthouse ELSE 'null' END AS lighthouse,
  features, technologies,
  CASE WHEN json_valid(metadata) THEN metadata ELSE 'null' END AS metadata
FROM loaded WHERE date = DATE '2025-06-01'
"""

EXPORT_HASH_LIST_CSV_SQL = """
SELECT 'reports/public_hash_list.csv' AS path, * FROM (
""" + SHARED_RESOURCE_HASHES_SQL + """
)
"""

CRAWL_MONTH_LOAD_SQL = """
WITH corrupt AS (
""" + CORRUPT_TECHNOLOGIES_CHECK_SQL + """
), short AS (
""" + PAGES_PER_CLIENT_CHECK_SQL + """
), fails AS (
  SELECT 'check_corrupt_technologies' AS "table", CAST(NULL AS VARCHAR) AS client, count(*) AS rows FROM corrupt
  HAVING count(*) > 0
  UNION ALL
  SELECT 'check_pages_per_client', CAST(NULL AS VARCHAR), count(*) FROM short HAVING count(*) > 0
), written AS (
  SELECT 'pages' AS "table", client, count(*) AS rows FROM staging_pages
  WHERE date = DATE '2025-06-01' AND client IN ('desktop', 'mobile') GROUP BY client
  UNION ALL
  SELECT 'requests', client, count(*) FROM staging_requests
  WHERE date = DATE '2025-06-01' AND client IN ('desktop', 'mobile') AND is_root_page IS NOT NULL
    AND rank IS NOT NULL GROUP BY client
  UNION ALL
  SELECT 'parsed_css', client, count(*) FROM staging_parsed_css
  WHERE date = DATE '2025-06-01' AND client IN ('desktop', 'mobile') GROUP BY client
), expected AS (
  SELECT t AS "table", c AS client FROM (VALUES ('pages'), ('requests'), ('parsed_css')) AS x(t),
    (VALUES ('desktop'), ('mobile')) AS y(c)
)
SELECT * FROM fails
UNION ALL
SELECT e."table", e.client, coalesce(w.rows, 0) FROM expected e LEFT JOIN written w USING ("table", client)
WHERE NOT EXISTS (SELECT 1 FROM fails)
"""
