"""Report lenses: the overlapping page cohorts every report is cut by.

A page belongs to ``all``; to ``top1k`` ... ``top1m`` when its popularity
bucket is at or below the bound; and to ``drupal``, ``magento``,
``wordpress`` when the platform was detected on it. A null rank or a null
technology list adds no rank or platform lens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lens names in report order, with their rank bounds and platform names.
LENS_NAMES = ("all", "top1k", "top10k", "top100k", "top1m", "drupal", "magento", "wordpress")
RANK_LENSES = (("top1k", 1000), ("top10k", 10000), ("top100k", 100000), ("top1m", 1000000))
PLATFORM_LENSES = (("drupal", "Drupal"), ("magento", "Magento"), ("wordpress", "WordPress"))


def has_technology(technologies: Column, name: str) -> Column:
    """True when an entry of the technologies array is exactly ``name``."""
    return F.coalesce(F.exists(technologies, lambda t: t["technology"] == F.lit(name)), F.lit(False))


def lens_array(rank: Column | None = None, technologies: Column | None = None) -> Column:
    """Array of the lens names a page belongs to."""
    rank = F.col("rank") if rank is None else rank
    technologies = F.col("technologies") if technologies is None else technologies
    items = [F.lit("all")]
    items += [F.when(rank <= bound, F.lit(name)) for name, bound in RANK_LENSES]
    items += [F.when(has_technology(technologies, tech), F.lit(name)) for name, tech in PLATFORM_LENSES]
    return F.array_compact(F.array(*items))


def with_lens(df, rank: Column | None = None, technologies: Column | None = None, name: str = "lens"):
    """One row per page and lens it belongs to."""
    return df.withColumn(name, F.explode(lens_array(rank, technologies)))
