"""Whole jobs on the smallest bundled data: writes, reruns and agreement of nested and flat reports."""

import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import functions as F

from crawlstat.plans import crawl, reports, technology
from crawlstat.sources.storage import Warehouse


def test_crawl_month_load_is_idempotent(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    wh = Warehouse(f"{scratch}/wh-crawl-job")
    first = {(r.table, r.client): r.rows for r in crawl.crawl_month_load(spark, data, pages_floor=1, warehouse=wh).collect()}
    again = {(r.table, r.client): r.rows for r in crawl.crawl_month_load(spark, data, pages_floor=1, warehouse=wh).collect()}
    assert first == again
    stored = wh.read(spark, crawl.PAGES).groupBy("client").count().collect()
    assert {r.client: r["count"] for r in stored} == {c: first[("pages", c)] for c in ("desktop", "mobile")}


def test_crawl_month_load_gate(spark, data_root, scratch):
    rows = crawl.crawl_month_load(spark, f"{data_root}/sf0.001", warehouse=Warehouse(f"{scratch}/wh-gated")).collect()
    assert [(r.table, r.client) for r in rows] == [("check_pages_per_client", None)]


def test_field_run_reports_agree(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    devices, ranks = duckdb.sql(
        f"SELECT count(DISTINCT device), count(DISTINCT rank) FROM '{data}/field_device_summary.parquet' "
        "WHERE date = DATE '2025-05-01'").fetchall()[0]
    wh = Warehouse(f"{scratch}/wh-field-job")
    out = {r.table: r.rows for r in technology.field_technology_run(
        spark, data, country_floor=0, devices=devices, ranks=ranks, warehouse=wh).collect()}
    assert out["technology_cube"] == out["tech_report_adoption_flat"]
    month = dt.date(2025, 5, 1)
    nested = wh.read_partition(spark, "reports/tech_report_adoption", month)
    flat = wh.read_partition(spark, "reports/tech_report_adoption_flat", month)
    key = ["geo", "rank", "technology", "version"]
    summed = flat.groupBy(*key).agg(F.sum("origins").alias("total"))
    both = nested.join(summed, key).where(F.col("adoption.desktop") + F.col("adoption.mobile") != F.col("total"))
    assert both.count() == 0
    # A version never has more origins than its technology's ALL row.
    versions = flat.where(F.col("version") != "ALL").alias("v").join(
        flat.where(F.col("version") == "ALL").alias("a"), ["geo", "client", "rank", "technology"])
    assert versions.where(F.col("v.origins") > F.col("a.origins")).count() == 0


def test_backfill_replaces_only_its_months(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    wh = Warehouse(f"{scratch}/wh-backfill")
    schema = "client string, lens string, bin double, volume double, pdf double, cdf double, metric string, date date"
    table = wh.path(reports.report_table("bytesTotal", "histogram"))
    for date in (dt.date(2024, 1, 1), dt.date(2025, 6, 1)):
        outside = spark.createDataFrame([("desktop", "old", 1.0, 1.0, 1.0, 1.0, "bytesTotal", date)], schema)
        outside.write.parquet(f"{table}/date={date}")
    # A report that has no input this time loses the rows of an earlier run.
    stale = wh.path(reports.report_table("cruxInp", "histogram")) + "/date=2025-04-01"
    spark.createDataFrame([("desktop", "old", 1.0, 1.0, 1.0, 1.0, "cruxInp", dt.date(2025, 4, 1))], schema).write.parquet(stale)
    result = reports.backfill_reports(spark, data, "2025-05-01", "2025-06-01", wh)
    other = reports.export_timeseries_documents(spark, data, "2025-06-01", "2025-06-01", wh)
    again = {(r.date, r.metric, r.kind): r.rows
             for r in reports.backfill_reports(spark, data, "2025-05-01", "2025-06-01", wh).collect()}
    # Results stay readable after later runs have replaced the files of theirs.
    first = {(r.date, r.metric, r.kind): r.rows for r in result.collect()}
    assert first == again and len(first) == 2 * 111
    stored = wh.read(spark, reports.report_table("bytesTotal", "histogram"))
    assert [r.date for r in stored.where("lens = 'old'").collect()] == [dt.date(2024, 1, 1)]
    assert spark.read.parquet(stale).where("lens = 'old'").count() == 0

    # Time-series files: the whole history, dates ascending, clients descending.
    bodies = {r.path: json.loads(r.body) for r in other.collect()}
    pages = bodies["reports/numUrls.json"]
    assert [(p["date"], p["client"]) for p in pages] == [(d, c) for d in ("2025_05_01", "2025_06_01") for c in ("mobile", "desktop")]
    assert set(pages[0]) == {"client", "date", "timestamp", "urls"} and pages[0]["timestamp"] == "1746057600000"
    assert {f"reports/{m}.json" for m in reports.VALUE_COLUMNS} >= {p for p in bodies if p.count("/") == 1}


def test_loads_stay_readable_after_a_rerun(spark, data_root, scratch):
    data, wh = f"{data_root}/sf0.001", Warehouse(f"{scratch}/wh-rerun")
    for job in (crawl.ingest_parsed_css_month, crawl.top_rank_sample_pages, technology.technology_cube):
        first = job(spark, data, warehouse=wh)
        assert job(spark, data, warehouse=wh).count() == len(first.collect())


def test_page_load_stops_at_a_gate(spark, data_root, scratch):
    data, wh = f"{data_root}/sf0.001", Warehouse(f"{scratch}/wh-gate")
    with pytest.raises(ValueError, match="too few pages"):
        crawl.ingest_pages_month(spark, data, warehouse=wh, pages_floor=10**9)
    assert not wh.exists(spark, crawl.PAGES)
