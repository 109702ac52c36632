import tempfile
from concurrent.futures import ThreadPoolExecutor

from crawlstat.plans.reports import report_table, stored_reports
from crawlstat.sources.storage import Warehouse

SCHEMA = "metric string, date date, p50 double"


def test_stored_reports_can_be_read_while_another_run_replaces_them(spark, scratch):
    warehouse = Warehouse(tempfile.mkdtemp(prefix="reports-", dir=scratch))
    table = report_table("bytesHtml", "timeseries")

    def store(n):
        rows = spark.sql(f"SELECT 'bytesHtml' AS metric, DATE '2025-04-01' AS date, CAST({n} AS DOUBLE) AS p50 FROM range({n % 3 * 500 + 1})")
        warehouse.replace_file(rows, table, "2025-04-01")

    store(0)
    schema = spark.createDataFrame([], SCHEMA).schema
    with ThreadPoolExecutor(1) as pool:
        other = pool.submit(lambda: [store(n) for n in range(1, 40)])
        while not other.done():
            got = {(r.p50, r["count"]) for r in stored_reports(spark, warehouse, "timeseries", schema).groupBy("p50").count().collect()}
            assert len(got) == 1 and all(count == n % 3 * 500 + 1 for n, count in got)
    other.result()
    assert stored_reports(spark, warehouse, "timeseries", schema).first().p50 == 39
