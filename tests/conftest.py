import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (environment variable TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="crawlstat-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("crawlstat-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", f"{scratch}/spark-warehouse")
        .config("spark.crawlstat.warehouse", f"{scratch}/warehouse")
        .config("spark.crawlstat.exports", f"{scratch}/exports")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def staging_schemas(spark, data_root):
    """Schemas of the staged tables, taken from the smallest bundled data."""
    base = f"{data_root}/sf0.001"
    names = ["staging_pages", "staging_requests", "field_device_summary", "field_histograms",
             "technology_catalog", "category_catalog", "country_catalog", "field_country_summary",
             "report_archive"]
    return {n: spark.read.parquet(f"{base}/{n}.parquet").schema for n in names}


@pytest.fixture
def make_dir(spark, staging_schemas, scratch):
    """Write small tables built by a test into a fresh data folder and return its path."""

    def build(**tables):
        folder = tempfile.mkdtemp(prefix="data-", dir=scratch)
        for name, rows in tables.items():
            schema = staging_schemas[name]
            full = [{f.name: r.get(f.name) for f in schema.fields} for r in rows]
            spark.createDataFrame(full, schema).write.parquet(f"{folder}/{name}.parquet")
        return folder

    return build
