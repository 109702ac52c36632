"""Exported files and the small functions behind them, by content."""

import datetime as dt
import json
import pathlib

from pyspark.sql import functions as F

from crawlstat.functions import json as J
from crawlstat.operators.histogram import shares
from crawlstat.plans import archive_jobs, crawl, technology
from crawlstat.plans.request_reports import _h3_units
from crawlstat.sources import exports as X


def test_histogram_file(spark):
    rows = [("mobile", 2.0, 1.0, 0.5, 1.0), ("mobile", None, 1.0, 0.5, 0.5), ("desktop", 3.0, 4.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "client string, bin double, volume double, pdf double, cdf double").select(
        "*", F.lit("fcp").alias("metric"), F.lit("top1k").alias("lens"), F.lit(dt.date(2025, 6, 1)).alias("date"))
    (doc,) = X.histogram_documents(df).collect()
    assert doc.path == "reports/top1k/2025_06_01/fcp.json"
    assert [(x["client"], x["bin"]) for x in json.loads(doc.body)] == [("desktop", 3.0), ("mobile", None), ("mobile", 2.0)]


def test_documents_keep_null_columns(spark):
    df = spark.createDataFrame([(dt.date(2025, 5, 1), "ALL", None)], "date date, technology string, description string")
    (doc,) = technology._docs("technologies", df).collect()
    assert json.loads(doc.doc) == {"date": "2025-05-01", "technology": "ALL", "description": None}
    legacy = technology.legacy_documents({n: spark.createDataFrame([("ALL", None)], "version string, page_weight string")
                                          for n in ("adoption", "core_web_vitals", "lighthouse", "page_weight")})
    assert json.loads(legacy.where("collection = 'page_weight'").first().doc) == {"pageWeight": None}


def test_element_popularity_file(spark):
    rows = [("mobile", "div", 2, 4, 0.5, ["b"]), ("desktop", "div", 2, 4, 0.5, ["a"]), ("mobile", "p", 4, 4, 1.0, [])]
    df = spark.createDataFrame(rows, "client string, element string, pages long, total long, pct double, sample_urls array<string>")
    doc = crawl.element_popularity_document(df, "2025-06-01").first()
    assert doc.path == "reports/2025_06_01/htmlElementPopularity.json"
    assert [(x["client"], x["element"]) for x in json.loads(doc.body)] == [("mobile", "p"), ("desktop", "div"), ("mobile", "div")]


def test_csv_keeps_line_breaks_and_quotes(spark, scratch):
    rows = [("a\nb", 'say "hi", \\ there'), ("c", None)]
    df = spark.createDataFrame(rows, "url string, text string")
    path = X.write_single_csv(spark, df, f"{scratch}/csv", "out.csv")
    assert {tuple(r) for r in spark.read.options(**X.CSV_OPTIONS).csv(path).collect()} == set(rows)


def test_json_validity_and_numeric_text(spark):
    texts = {'{"a":1,"a":2}': True, "{}": True, "null": True, "[1, [2]]": True, '"x"': True, "": False, "{'a':1}": False,
             '{"a":1': False, '{"a":1} x': False, "1, 2": False, "NaN": False, None: False}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.ok for r in df.select("t", J.is_valid("t").alias("ok")).collect()} == texts
    numbers = {'"1.5"': 1.5, '"-2e3"': -2000.0, '"1d"': None, '"2f"': None, '"NaN"': None, '""': None, "7": 7.0}
    df = spark.createDataFrame([(t,) for t in numbers], "t string").select("t", J.number_or_numeric_text(J.parse("t")).alias("n"))
    assert {r.t: r.n for r in df.collect()} == numbers


def test_histogram_that_sums_to_zero(spark):
    df = spark.createDataFrame([("a", 1, 0.0), ("b", 1, 2.0)], "k string, bin int, volume double")
    assert {r.k: r.pdf for r in shares(df, ["k"]).collect()} == {"a": None, "b": 1.0}


def test_http3_offers(spark):
    offers = {'h3=":443"; ma=86400': 1, 'h2=":443", h3-29=":443"': 1, 'h2=":1"\nh3=":2"': 0, 'h2=":1", X = a, h3=":2"': 0,
              'h3=":1", X = a': 1, "clear": 0}
    df = spark.createDataFrame([(v, [("alt-svc", v)]) for v in offers], "v string, h array<struct<name string, value string>>")
    assert {r.v: r.n for r in df.select("v", _h3_units(F.col("h"), F.lit("h2"))[1].alias("n")).collect()} == offers


def test_css_rules_at_any_depth(spark, scratch):
    rule = lambda n, *inner: {"type": "rule", "selectors": ["s"] * n, "declarations": [*inner]}
    css = {"stylesheet": {"rules": [rule(2, {"type": "declaration"}), {"type": "media", "rules": [rule(1, {"type": "declaration"}, {"type": "declaration"})]}]}}
    texts = [json.dumps(css), "not json", None, "{}"]
    df = spark.createDataFrame([(t,) for t in texts], "css string")
    counts = F.arrow_udf(crawl._css_sizes, "struct<rules: long, selectors: long, declarations: long>")
    assert [tuple(r[0]) for r in df.select(counts("css")).collect()] == [(2, 3, 3), (0, 0, 0), (0, 0, 0), (0, 0, 0)]


def test_files_are_replaced_whole(spark, scratch):
    root = f"{scratch}/documents"
    X.write_documents(spark.createDataFrame([("reports/a.json", "[1]"), ("reports/top1k/b=%1 é.json", "[\n2]")], "path string, body string"), root)
    X.write_documents(spark.createDataFrame([("reports/a.json", "[3]")], "path string, body string"), root)
    files = {str(f.relative_to(root)): f.read_text() for f in pathlib.Path(root).rglob("*") if f.is_file() and f.suffix != ".crc"}
    assert files == {"reports/a.json": "[3]\n", "reports/top1k/b=%1 é.json": "[\n2]\n"}


def test_merged_history(spark):
    day, month = dt.date(2024, 1, 1), dt.date(2025, 6, 1)
    schema = "metric string, lens string, client string, date date, name string, value double"
    archive = spark.createDataFrame([
        ("numUrls", "all", "mobile", day, "urls", 5.0), ("numUrls", "all", "mobile", day, "urls", 5.0), ("numUrls", "all", "desktop", month, "urls", 7.0),
        ("numUrls", "top1k", "desktop", month, "urls", 7.0), ("numUrls", "all", "mobile", None, "urls", 1.0), ("old", "all", "mobile", month, "p10", None),
        ("cruxFastFcp", "all", "mobile", month, "percent", 2.0), ("cruxFastFcp", "all", "mobile", dt.date(2025, 5, 1), "percent", 3.0)], schema)
    new = spark.createDataFrame([("numUrls", "all", "mobile", month, "urls", 9.0), ("numUrls", "all", "desktop", month, "urls", 8.0)], schema)
    history = archive_jobs.merged_history(archive, new, [month])
    got = sorted((r.metric, str(r.date), r.client, r.value, r.source) for r in history.collect())
    assert got == [("cruxFastFcp", "2025-06-01", "mobile", 2.0, "archive"), ("numUrls", "2024-01-01", "mobile", 5.0, "archive"),
                   ("numUrls", "2024-01-01", "mobile", 5.0, "archive"), ("numUrls", "2025-06-01", "desktop", 8.0, "recomputed"),
                   ("numUrls", "2025-06-01", "mobile", 9.0, "recomputed"), ("numUrls", "None", "mobile", 1.0, "archive"),
                   ("old", "2025-06-01", "mobile", None, "archive")]
    bodies = {r.path: json.loads(r.body) for r in X.history_documents(history).collect()}
    assert set(bodies) == {"reports/cruxFastFcp.json", "reports/numUrls.json", "reports/old.json"}
    assert [(x["date"], x["client"], x["urls"]) for x in bodies["reports/numUrls.json"]] == [
        (None, "mobile", 1.0), ("2024_01_01", "mobile", 5.0), ("2024_01_01", "mobile", 5.0), ("2025_06_01", "mobile", 9.0), ("2025_06_01", "desktop", 8.0)]
    assert bodies["reports/numUrls.json"][1]["timestamp"] == "1704067200000" and bodies["reports/old.json"][0]["p10"] is None
