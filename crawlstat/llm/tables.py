"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from crawlstat.session import checkpoint_dir, materialize


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet into the checkpoint folder and read again, much smaller there than a checkpoint.

    Later stages read it from storage, so a lost executor costs no earlier work. Without such a folder
    the frame is kept by Spark instead.
    """
    folder = checkpoint_dir(df.sparkSession)
    if not folder:
        return materialize(df)
    path = f"{folder}/tables-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
