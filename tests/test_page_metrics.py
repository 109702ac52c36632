"""Hand-computed cases for the lab page metrics, on small rows the tests build."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crawlstat.functions.lenses import lens_array
from crawlstat.operators.percentiles import both_grids, merged, sketch
from crawlstat.plans import page_reports as P

M = dt.date(2025, 6, 1)


def page(**kw):
    base = {"date": M, "client": "desktop", "page": "https://a.example/", "is_root_page": True,
            "root_page": "https://a.example/", "rank": 1000000}
    base.update(kw)
    return base


def test_lenses(spark):
    rows = spark.createDataFrame(
        [(10000, [("WordPress", [], [])]), (None, None)],
        "rank bigint, technologies array<struct<technology:string,categories:array<string>,info:array<string>>>")
    got = [sorted(r[0]) for r in rows.select(lens_array()).collect()]
    assert got == [sorted(["all", "top10k", "top100k", "top1m", "wordpress"]), ["all"]]


def test_bytes_total_histogram_keeps_null_bin(spark, make_dir):
    summaries = [None, '{"bytesTotal": 0}', '{"bytesTotal": 102399}', '{"bytesTotal": 102400}',
                 '{"bytesTotal": "5"}']  # text is not a number: null bin
    rows = [page(page=f"https://p{i}.example/", summary=s) for i, s in enumerate(summaries)]
    rows.append(page(client="Desktop", summary='{"bytesTotal": 1}'))  # other spelling: not a report page
    d = make_dir(staging_pages=rows)
    got = P.bytes_total_histogram(spark, d, M).where("lens = 'all'").orderBy(F.col("bin").asc_nulls_first()).collect()
    assert [(r.bin, r.volume) for r in got] == [(None, 2), (0, 2), (100, 1)]
    assert [round(r.cdf, 9) for r in got] == [0.4, 0.8, 1.0]


def test_quantile_grids(spark):
    df = spark.range(1, 11).select(F.col("id").cast("double").alias("v"))
    halves = df.groupBy(F.col("v") % 2).agg(sketch(F.col("v")).alias("s"))
    (q,) = halves.agg(merged(F.col("s")).alias("s")).select(both_grids(F.col("s"))).first()
    assert q[2] == 6 and q[7] == 5 and q[5:] == [1, 3, 5, 8, 9]


def test_audit_pass_rates(spark, make_dir):
    scores = ['1', 'true', '0', None]
    rows = []
    for i, s in enumerate(scores):
        audits = {} if s is None else {"canonical": f'{{"score": {s}}}', "hreflang": f'{{"score": {s}}}'}
        body = ",".join(f'"{k}": {v}' for k, v in audits.items())
        rows.append(page(page=f"https://p{i}.example/", lighthouse=f'{{"audits": {{{body}}}, "categories": {{}}}}'))
    d = make_dir(staging_pages=rows)
    got = {r.metric: r.percent for r in P.audit_pass_rates(spark, d, M).where("lens = 'all'").collect()}
    assert got["canonical"] == 50.0
    assert got["hreflang"] == pytest.approx(66.67)


def test_feature_adoption(spark, make_dir):
    two = [{"feature": "DurableStorageEstimate", "id": "1371", "type": "default"},
           {"feature": "x", "id": "1371", "type": "default"}]
    d = make_dir(staging_pages=[page(page="https://p1.example/", features=two),
                                page(page="https://p2.example/", features=[])])
    got = P.feature_adoption_rates(spark, d, M).where("lens = 'all' and metric = 'storageEstimate'").first()
    assert got.num_urls == 2 and got.percent == pytest.approx(66.66667)


def test_llms_and_lazy(spark, make_dir):
    # made-up custom metrics for the test
    others = ['{"llms_txt_validation": {"valid": true}, "img-loading-attr": ["LAZY"]}',
              '{"llms_txt_validation": {"valid": "true"}, "img-loading-attr": [" lazy"]}',
              'not json']
    rows = [page(page=f"https://p{i}.example/", custom_metrics={"other": o}) for i, o in enumerate(others)]
    d = make_dir(staging_pages=rows)
    llms = P.llms_txt_rate(spark, d, M).where("lens = 'all'").first().percent
    lazy = P.img_lazy_rate(spark, d, M).where("lens = 'all'").first().percent
    assert llms == pytest.approx(33.33) and lazy == pytest.approx(33.33)


def test_timing_percentiles_drop_all_null_fcp(spark, make_dir):
    d = make_dir(staging_pages=[page(payload='{"_SpeedIndex": 2000}')])
    got = {r.metric: r for r in P.timing_percentiles(spark, d, M).where("lens = 'all'").collect()}
    assert "fcp" not in got
    assert got["speedIndex"].p50 == 2.0
    assert got["ttci"].p50 is None  # unfiltered metric keeps its all-null group


def test_rounding_of_binary_halves(spark):
    from crawlstat.functions.numbers import round_half_away

    df = spark.createDataFrame([(4.645,), (0.125,), (-0.125,), (2.5,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away(F.col("x"), 2)).collect()]
    assert got == [4.64, 0.13, -0.13, 2.5, None]
