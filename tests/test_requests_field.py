"""Hand-computed cases for request and field metrics."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crawlstat.functions import vitals as V
from crawlstat.plans import field_reports as FR
from crawlstat.plans import request_reports as RR

M = dt.date(2025, 6, 1)
FM = dt.date(2025, 5, 1)
ROOT = {"date": M, "client": "desktop", "page": "https://a.example/", "is_root_page": True,
        "root_page": "https://a.example/", "rank": 1000}


def req(**kw):
    r = dict(ROOT)
    r.update({"url": "https://cdn.example/x.js", "type": "script"})
    r.update(kw)
    return r


def test_h3_units(spark, make_dir):
    headers = [{"name": "alt-svc", "value": 'h3=":443"; ma=86400'}, {"name": "alt-svc", "value": "clear"}]
    d = make_dir(staging_pages=[ROOT, ROOT],  # a repeated page key joins once
                 staging_requests=[req(summary='{"respHttpVersion": "HTTP/2"}', response_headers=headers),
                                   req(summary='{"respHttpVersion": "HTTP/2"}', response_headers=[])])
    got = RR.h3_request_rate(spark, d, M).where("lens = 'all'").first()
    assert got.percent == pytest.approx(33.33)


def test_h2_and_https(spark, make_dir):
    d = make_dir(staging_pages=[ROOT],
                 staging_requests=[req(summary='{"respHttpVersion": "HTTP/2"}'),
                                   req(url="http://x.example/", summary='{"respHttpVersion": "http/2"}'),
                                   req(rank=None, summary='{"respHttpVersion": "HTTP/2"}')])  # null rank never joins
    h2 = RR.h2_request_rate(spark, d, M).where("lens = 'all'").first().percent
    https = RR.https_request_rate(spark, d, M).where("lens = 'all'").first().percent
    assert h2 == 50.0 and https == 50.0


def test_eval_js_rounds_half_away(spark, make_dir):
    payloads = ['{"_cpu.EvaluateScript": 9}', '{"_cpu.EvaluateScript": 10}', '{"_cpu.EvaluateScript": 30}',
                '{"_cpu.EvaluateScript": "30"}']
    d = make_dir(staging_pages=[ROOT], staging_requests=[req(payload=p) for p in payloads])
    got = RR.eval_js_histogram(spark, d, M).where("lens = 'all'").orderBy("bin").collect()
    assert [(r.bin, r.volume) for r in got] == [(0, 1), (20, 1), (40, 1)]


def bins(*triples):
    return {"histogram": {"bin": [{"start": s, "end": e, "density": p} for s, e, p in triples]}}


def test_spread_histogram(spark, make_dir):
    page = dict(ROOT, date=FM)
    d = make_dir(staging_pages=[page], field_histograms=[{
        "yyyymm": 202505, "origin": "https://a.example", "form_factor": {"name": "desktop"},
        "first_paint": bins((0, 200, 0.5), (200, 250, 0.25), (250, None, 0.25))}])
    got = FR.field_spread_histograms(spark, d, FM).where("lens = 'all'").orderBy("bin").collect()
    assert [(r.bin, r.volume, r.pdf) for r in got] == [(0.0, 0.25, 0.5), (0.1, 0.25, 0.5)]


def test_good_and_non_zero(spark):
    df = spark.createDataFrame([(0.75, 0.25, 0.0), (0.0, 0.0, 0.0)], "fast_lcp double, avg_lcp double, slow_lcp double")
    got = df.select(V.is_good("lcp"), V.is_non_zero("lcp")).collect()
    assert [tuple(r) for r in got] == [(True, True), (None, False)]


def test_origin_shares(spark, make_dir):
    page = dict(ROOT, date=FM)
    row = {"date": FM, "yyyymm": 202505, "origin": "https://a.example", "device": "desktop", "rank": 1000,
           "fast_fcp": 0.8, "avg_fcp": 0.1, "slow_fcp": 0.1, "fast_lcp": 0.0, "avg_lcp": 0.0, "slow_lcp": 0.0}
    d = make_dir(staging_pages=[page], field_device_summary=[row, dict(row, device="tablet")])
    got = {r.metric: r.percent for r in FR.field_origin_shares(spark, d, FM).where("lens = 'all'").collect()}
    assert got["cruxFastFcp"] == 100.0 and got["cruxSlowFcp"] == 0.0 and got["cruxFastLcp"] is None
