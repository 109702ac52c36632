"""Published tables on Parquet: month partitions and snapshots.

A published table is a directory of Parquet files partitioned by ``date``
(``<table>/date=YYYY-MM-DD/``). Loading a month overwrites exactly that
partition directory, also when the month has no rows, so a rerun is
idempotent and other months are untouched. Spark's dynamic partition
overwrite is not used because it keeps the old rows of a month whose new
result is empty. Replacing a directory is not atomic for concurrent readers; small
months that others read meanwhile are one file, replaced by a rename.

Snapshot tables are rewritten in full on each run.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlstat.sources.tables import as_date

# Session setting naming the root folder of the published tables.
WAREHOUSE_CONF = "spark.crawlstat.warehouse"


def default_warehouse(spark: SparkSession) -> str:
    """Root folder for published tables: ``spark.crawlstat.warehouse`` or the session's warehouse folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/crawlstat"
    return root.rstrip("/")


@dataclass(frozen=True)
class Warehouse:
    root: str

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def replace_partition(self, df: DataFrame, table: str, value, column: str = "date") -> None:
        """Overwrite one partition of ``table`` with ``df`` (its ``column`` is dropped on write)."""
        target = f"{self.path(table)}/{column}={as_date(value).isoformat()}"
        df.drop(column).write.mode("overwrite").parquet(target)

    def replace_file(self, df: DataFrame, table: str, value, column: str = "date") -> None:
        """Overwrite one partition of ``table`` with ``df`` as one file; readers find the old rows or the new ones.

        ``df`` is written beside the tables first. ``column`` is kept inside the file.
        """
        spark = df.sparkSession
        jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
        hadoop = jvm.org.apache.hadoop.fs
        target = hadoop.Path(f"{self.path(table)}/{column}={as_date(value).isoformat()}")
        fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        old = fs.globStatus(hadoop.Path(target, "part-*")) or []
        if len(old) > 1:
            df.coalesce(1).write.mode("overwrite").parquet(target.toString())
            return
        staging = hadoop.Path(f"{self.root}/_writing-{uuid.uuid4().hex}")
        df.coalesce(1).write.parquet(staging.toString())
        new = fs.globStatus(hadoop.Path(staging, "part-*"))[0].getPath()
        fs.mkdirs(target)
        replace = gateway.new_array(hadoop.Options.Rename, 1)
        replace[0] = hadoop.Options.Rename.OVERWRITE
        files = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
        place = old[0].getPath() if len(old) else hadoop.Path(target, "part-00000.snappy.parquet")
        # A local file system replaces at once only by the first call, which can fail while another run
        # replaces the same file; HDFS replaces at once only by the second.
        if not any(fs.rename(new, place) for _ in range(5)):
            files.rename(fs.makeQualified(new), fs.makeQualified(place), replace)
        fs.delete(staging, True)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.option("basePath", self.path(table)).parquet(self.path(table))

    def read_partition(self, spark: SparkSession, table: str, value, column: str = "date") -> DataFrame:
        """Rows of one partition, with the partition column restored as a date."""
        target = f"{self.path(table)}/{column}={as_date(value).isoformat()}"
        df = spark.read.parquet(target)
        return df.select(F.lit(as_date(value)).alias(column), *df.columns)

    def overwrite(self, df: DataFrame, table: str) -> None:
        df.write.mode("overwrite").parquet(self.path(table))

    def read_snapshot(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))

    def exists(self, spark: SparkSession, table: str) -> bool:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(table))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path)
