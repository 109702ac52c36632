"""Names for helper columns that clash with none of a table's own."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(name: str, *tables: DataFrame) -> str:
    """``name``, with underscores in front as long as a table has such a column in any letter case."""
    taken = {c.lower() for t in tables for c in t.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
