"""Hand-computed cases for the technology cube stages, reports and archive import."""

import datetime as dt

from pyspark.sql import functions as F

from crawlstat.operators import cube as C
from crawlstat.plans import technology as TJ
from crawlstat.sources import archive as AR

TECH = "array<struct<technology:string,categories:array<string>,info:array<string>>>"


def test_versions_not_deduplicated(spark):
    df = spark.createDataFrame([([("jQuery", [], ["3.5.1", "3.5.2", "beta"])],)], f"technologies {TECH}")
    got = sorted(tuple(r) for r in df.select(F.inline(C.version_pairs(F.col("technologies")))).collect())
    assert got == [("ALL", "ALL"), ("jQuery", "3.5"), ("jQuery", "3.5"), ("jQuery", "ALL")]


def test_passed_audits(spark):
    # made-up lab report for the test
    lh = ('{"categories": {"seo": {"auditRefs": [{"id": "a"}, {"id": "b", "group": "hidden"}, {"id": "c"}]}},'
          ' "audits": {"a": {"score": 1}, "b": {"score": 1}, "c": {"score": true}}}')
    df = spark.createDataFrame([(lh,)], "lighthouse string")
    got = df.select(F.inline(C.passed_audits(F.col("lighthouse")))).collect()
    assert [tuple(r) for r in got] == [("seo", "a")]


def test_reports_with_one_client(spark):
    cube = spark.createDataFrame(
        [(dt.date(2025, 5, 1), "ALL", "mobile", "ALL", "ALL", "ALL", 3,
          {"origins_with_good_cwv": 1, "origins_eligible_for_cwv": 2, **{f"origins_with_{k}_{x}": 1
                                                                        for k in ("good", "any") for x in C.VITALS}},
          [("seo", "a", 2)])],
        "date date, geo string, client string, rank string, technology string, version string, origins bigint, "
        "crux map<string,bigint>, audits array<struct<category:string,id:string,pass_origins:bigint>>")
    adoption = TJ.adoption_report(cube).first()
    assert (adoption.adoption.desktop, adoption.adoption.mobile) == (0, 3)
    vitals = TJ.vitals_report(cube).first().vitals
    assert vitals[0].name == "overall" and vitals[0].desktop is None and vitals[0].mobile.tested == 2
    audits = TJ.audits_report(cube).first().audits
    assert [(a.category, a.id, a.mobile.pass_origins, a.desktop.pass_origins) for a in audits] == [("seo", "a", 2, 0)]


def test_import_histograms_and_audit(spark):
    # made-up archive files for the test
    files = [
        ("reports/2016_01_01/bytesTotal.json", '[{"client":"desktop","bin":"1.5","volume":3,"pdf":0.5,"cdf":0.5},'
                                               '{"client":"desktop","bin":"","volume":1,"pdf":0.5,"cdf":1},'
                                               '{"client":"desktop","bin":"x","volume":1,"pdf":0,"cdf":1}]'),
        ("reports/top1k/2016_01_01/bytesTotal.json", '[{"client":"desktop","bin":1'),
        ("reports/top10k/2016_01_01/bytesTotal.json", ""),
    ]
    archive = spark.createDataFrame(files, "path string, body string")
    rows = AR.import_histograms(archive).collect()
    assert [(r.lens, r.bin) for r in rows] == [("all", 2.0), ("all", None), ("all", None)]
    audit = AR.audit_archive_files(spark, archive, dt.date(2016, 1, 1), dt.date(2016, 1, 1))
    status = {(r.lens, r.metric): r.status for r in audit.collect()}
    assert status[("all", "bytesTotal")] == "loaded"
    assert status[("top1k", "bytesTotal")] == "corrupt"
    assert status[("top10k", "bytesTotal")] == "corrupt"
    assert status[("top100k", "bytesTotal")] == "missing"
    assert len(status) == 8 * 37


def test_calendar(spark):
    archive = spark.createDataFrame([("reports/x.json", "[]")], "path string, body string")
    got = [r.date for r in AR.crawl_calendar(spark, archive, dt.date(2018, 11, 20), dt.date(2019, 2, 1)).collect()]
    assert got == [dt.date(2018, 12, 1), dt.date(2018, 12, 15), dt.date(2019, 1, 1), dt.date(2019, 2, 1)]


def test_archive_loads_skip_filled_metrics_and_replace_series(spark, make_dir, scratch):
    from crawlstat.plans import archive_jobs as AJ
    from crawlstat.sources.storage import Warehouse

    # made-up archive files for the test
    files = [
        {"path": "reports/2016_01_01/bytesTotal.json", "body": '[{"client":"desktop","bin":1,"volume":2,"pdf":1,"cdf":1}]',
         "size_bytes": 10, "updated": dt.datetime(2016, 1, 2)},
        {"path": "reports/bytesTotal.json", "size_bytes": 10, "updated": dt.datetime(2016, 1, 2),
         "body": '[{"client":"desktop","date":"2016_01_01","timestamp":"1451606400000","p50":"3"}]'},
    ]
    d = make_dir(report_archive=files)
    wh = Warehouse(f"{scratch}/wh-archive-load")
    assert AJ.load_histogram_archive(spark, d, wh).count() == 1
    assert AJ.load_histogram_archive(spark, d, wh).count() == 0  # the metric is already filled
    assert AJ.load_histogram_archive(spark, d, wh, force=True).count() == 1
    assert wh.read(spark, AJ.IMPORTED_HISTOGRAM_TABLE).count() == 1
    # Retrying one file keeps the metric's other lenses.
    more = [files[0] | {"path": f"reports/{lens}2016_01_01/bytesTotal.json"} for lens in ("", "top1k/", "drupal/")]
    wider = make_dir(report_archive=more)
    assert AJ.load_histogram_archive(spark, wider, wh, force=True).count() == 3
    assert AJ.load_histogram_archive(spark, wider, wh, paths=[more[1]["path"]]).count() == 1
    assert wh.read(spark, AJ.IMPORTED_HISTOGRAM_TABLE).count() == 3
    series = AJ.load_timeseries_archive(spark, d, wh)
    assert [(r.metric, r.name, r.value) for r in series.collect()] == [("bytesTotal", "p50", 3.0)]
    assert AJ.load_timeseries_archive(spark, d, wh).count() == 1  # replaced, not appended


def test_only_exact_page_repeats_count_once(spark, make_dir):
    tech = [{"technology": "WordPress", "categories": ["CMS"], "info": ["6.4"]}]
    page = {"date": dt.date(2025, 5, 1), "client": "mobile", "page": "https://a.example/", "root_page": "https://a.example/",
            "is_root_page": True, "rank": 1000, "technologies": tech, "payload": "{}"}
    catalog = [{"name": "WordPress", "categories": ["CMS"]}]
    folder = make_dir(staging_pages=[{**page, "summary": '{"bytesTotal": 100}'}, {**page, "summary": '{"bytesTotal": 100}'},
                                     {**page, "summary": '{"bytesTotal": 100}', "payload": None}, {**page, "summary": '{"bytesTotal": 400}'}],
                      technology_catalog=catalog)
    versions = [(r.technology, r.version) for r in TJ.technology_versions(spark, folder).collect()]
    assert versions.count(("ALL", "ALL")) == 3 and versions.count(("WordPress", "6.4")) == 3
    means = {r.technology: r.bytes_total for r in TJ.origin_lab_means(spark, folder).collect()}
    assert means["ALL"] == 200
