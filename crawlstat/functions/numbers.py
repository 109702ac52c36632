"""Numeric helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, places: int = 0) -> Column:
    """Round a double to ``places`` decimals, halfway cases away from zero, on its binary value.

    ``4.645`` is stored as ``4.64499...`` and rounds to ``4.64``; exact halves such as ``0.125``
    round away from zero. This is the rounding of the C library's ``round`` applied to
    ``x * 10^places``, which report readers and SQL engines over the same doubles reproduce.
    """
    scale = float(10 ** places)
    return F.signum(x) * F.floor(F.abs(x) * scale + 0.5) / scale
