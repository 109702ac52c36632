"""Real-user vitals rules: shares of density triples and good/present tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Density triples of the field summaries: (name, first, middle, last).
TRIPLES = {
    "fp": ("fast_fp", "avg_fp", "slow_fp"),
    "fcp": ("fast_fcp", "avg_fcp", "slow_fcp"),
    "dcl": ("fast_dcl", "avg_dcl", "slow_dcl"),
    "ol": ("fast_ol", "avg_ol", "slow_ol"),
    "lcp": ("fast_lcp", "avg_lcp", "slow_lcp"),
    "fid": ("fast_fid", "avg_fid", "slow_fid"),
    "inp": ("fast_inp", "avg_inp", "slow_inp"),
    "ttfb": ("fast_ttfb", "avg_ttfb", "slow_ttfb"),
    "cls": ("small_cls", "medium_cls", "large_cls"),
}

GOOD_SHARE = 0.75
POOR_SHARE = 0.25


def triple_sum(triple: str) -> Column:
    a, b, c = TRIPLES[triple]
    return F.col(a) + F.col(b) + F.col(c)


def share(column: str, triple: str) -> Column:
    """One density over the sum of its triple; null when the sum is zero or null."""
    total = triple_sum(triple)
    return F.when(total != 0, F.col(column) / total)


def is_good(triple: str) -> Column:
    """The first density is at least 75% of the triple; null on a zero or null total."""
    return share(TRIPLES[triple][0], triple) >= GOOD_SHARE


def is_non_zero(triple: str) -> Column:
    """The triple has a positive total; null when a density is null."""
    return triple_sum(triple) > 0
