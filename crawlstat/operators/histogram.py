"""Histograms: volume, share (pdf) and running share (cdf) per bin.

Counting runs as a grouped aggregate, so each task combines its rows before
the shuffle and only one row per group and bin crosses the network. The two
window functions then run over the already aggregated bins, partitioned by
the group keys, which keeps them small whatever the input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shares(counts: DataFrame, keys: Sequence[str], bin_col: str = "bin", volume_col: str = "volume") -> DataFrame:
    """Add ``pdf`` (share of the group) and ``cdf`` (running share, bins ascending, null first); null if the group sums to zero."""
    group = Window.partitionBy(*keys)
    running = (
        Window.partitionBy(*keys)
        .orderBy(F.col(bin_col).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    with_pdf = counts.withColumn("pdf", F.try_divide(F.col(volume_col), F.sum(volume_col).over(group)))
    return with_pdf.withColumn("cdf", F.sum("pdf").over(running))


def histogram(df: DataFrame, keys: Sequence[str], bin_col: str = "bin", weight: Column | str | None = None) -> DataFrame:
    """Histogram of ``bin_col`` per group of ``keys``.

    Without ``weight``, ``volume`` is the row count; with it, the sum of the
    weight. Null bins form their own bin, which sorts first.
    """
    if weight is None:
        agg = F.count(F.lit(1)).alias("volume")
    else:
        agg = F.sum(weight).alias("volume")
    counts = df.groupBy(*keys, bin_col).agg(agg)
    return shares(counts, keys, bin_col)
