"""Parsing the JSON documents of crawled pages once per row.

Report metrics read many paths from the same few documents. The documents
are parsed into VARIANT columns in one projection; every metric then reads
from those columns, so each document is parsed once per page however many
metrics use it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlstat.functions import json as J
from crawlstat.functions.lenses import lens_array

# Names of the parsed document columns.
PAYLOAD = "payload_v"
SUMMARY = "summary_v"
LIGHTHOUSE = "lighthouse_v"
LIGHTHOUSE_NONEMPTY = "lighthouse_nonempty"
OTHER = "other_v"


def with_documents(pages: DataFrame, keep: tuple[str, ...] = ("date", "client", "page", "features"),
                   lens: bool = True) -> DataFrame:
    """Project ``keep`` columns, the parsed documents and, optionally, the lens array."""
    cols = [F.col(c) for c in keep]
    if lens:
        cols.append(lens_array().alias("lenses"))
    cols += [
        J.parse("payload").alias(PAYLOAD),
        J.parse("summary").alias(SUMMARY),
        J.parse("lighthouse").alias(LIGHTHOUSE),
        J.parse(F.col("custom_metrics.other")).alias(OTHER),
        F.col("lighthouse").alias("lighthouse_text"),
    ]
    parsed = pages.select(*cols)
    return parsed.withColumn(
        LIGHTHOUSE_NONEMPTY, J.is_nonempty_document("lighthouse_text", LIGHTHOUSE)
    ).drop("lighthouse_text")
