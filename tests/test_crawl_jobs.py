"""Repair, loads, latest views and the monthly analyses on small rows the tests build."""

import datetime as dt
import pathlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from crawlstat.operators.repair import repair_technologies
from crawlstat.plans import crawl
from crawlstat.sources.storage import Warehouse

M = dt.date(2025, 6, 1)
TECH = "array<struct<technology:string,categories:array<string>,info:array<string>>>"


def catalog(spark):
    return spark.createDataFrame([("WordPress", None, None, ["CMS", "Blogs"]), ("jQuery", None, None, [])],
                                 "name string, description string, icon string, categories array<string>")


def test_repair_drops_unknown_and_restores_categories(spark):
    pages = spark.createDataFrame([
        ([("WordPress", ["Wrong"], ["6.4"]), ("Unknown", ["CMS"], [])],),
        ([("jQuery", [], ["3.7"])],),  # known with an empty list: not affected
        (None,),
    ], f"technologies {TECH}")
    for fn in (repair_technologies,):
        got = fn(pages, catalog(spark)).select("affected", "technologies").collect()
        rows = sorted([(r.affected, None if r.technologies is None else [tuple(t) for t in r.technologies])
                       for r in got], key=str)
        assert (True, [("WordPress", ["CMS", "Blogs"], ["6.4"])]) in rows
        assert (False, [("jQuery", [], ["3.7"])]) in rows
        assert (False, None) in rows


def test_replace_partition_rerun_and_empty(spark, scratch):
    wh = Warehouse(f"{scratch}/wh-partitions")
    df = spark.createDataFrame([(dt.date(2025, 5, 1), 1), (dt.date(2025, 6, 1), 2)], "date date, v int")
    for d in (dt.date(2025, 5, 1), dt.date(2025, 6, 1)):
        wh.replace_partition(df.where(F.col("date") == d), "t", d)
    wh.replace_partition(df.where(F.col("date") == dt.date(2025, 6, 1)), "t", dt.date(2025, 6, 1))
    assert sorted(r.v for r in wh.read(spark, "t").collect()) == [1, 2]
    wh.replace_partition(df.limit(0), "t", dt.date(2025, 6, 1))
    assert [r.v for r in wh.read(spark, "t").collect()] == [1]


def test_latest_window(spark):
    df = spark.createDataFrame([(dt.date(2025, 4, 20), 1)], "date date, v int")
    assert crawl.latest(df, dt.date(2025, 6, 20)).count() == 1  # 61 days old
    assert crawl.latest(df, dt.date(2025, 6, 21)).count() == 0  # 62 days old


def test_stored_months_are_clustered(spark, data_root, scratch):
    wh = Warehouse(f"{scratch}/clustered")
    # Small files would be joined into one.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        crawl.ingest_pages_month(spark, f"{data_root}/sf0.01", M, wh)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    spans = []
    for path in pathlib.Path(wh.path(crawl.PAGES)).rglob("part-*.parquet"):
        file = pq.ParquetFile(path)
        names = [file.schema.column(i).path for i in range(len(file.schema))]
        for g in range(file.num_row_groups):
            spans.append([file.metadata.row_group(g).column(names.index(c)).statistics for c in crawl.CLUSTERED])
    assert len(spans) > 4
    assert sum(client.min != client.max for client, _, _ in spans) <= 1
    # A read of the most popular sites can skip row groups by their statistics.
    assert any(rank.has_min_max and rank.min > crawl.SAMPLE_MAX_RANK for _, _, rank in spans)
