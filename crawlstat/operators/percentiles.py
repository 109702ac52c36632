"""Approximate percentiles on the two report grids, from mergeable sketches.

Grid A takes the probabilities 101, 251, 501, 751 and 901 over 1001, grid B
0.10 ... 0.90. Values are sketched once per group of pages; the sketches of
overlapping groups are merged from those, so no value is repeated for a group
and no group is ever collected whole. Up to ``SKETCH_SIZE`` values a percentile
is exact; beyond, its rank is off by about 0.1 % of the values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRID_A = (101 / 1001, 251 / 1001, 501 / 1001, 751 / 1001, 901 / 1001)
GRID_B = (0.10, 0.25, 0.50, 0.75, 0.90)
QUANTILE_NAMES = ("p10", "p25", "p50", "p75", "p90")

SKETCH_SIZE = 4096


def sketch(value: Column) -> Column:
    """Aggregate of numbers into a sketch; nulls are left out."""
    return F.kll_sketch_agg_double(value, SKETCH_SIZE)


def merged(sketches: Column) -> Column:
    """Aggregate of sketches into one."""
    return F.kll_merge_agg_double(sketches, SKETCH_SIZE)


def both_grids(sketch: Column) -> Column:
    """Array of 10 quantiles: grid A (indices 0-4) then grid B (5-9); null for a sketch without values."""
    probs = F.array(*[F.lit(p) for p in GRID_A + GRID_B])
    return F.when(F.kll_sketch_get_n_double(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, probs))


def pick(quantiles: Column, grid_is_a: Column, i: int) -> Column:
    """Quantile ``i`` (0-4) of the chosen grid from a ``both_grids`` array."""
    return F.when(grid_is_a, quantiles[i]).otherwise(quantiles[i + 5])
