"""Joins against small tables, broadcast only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows.
BROADCAST_MAX_ROWS = 100_000


def bounded_rows(small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> int | None:
    """Row count of ``small`` if it is at most ``max_rows``, else None.

    Counting stops after ``max_rows + 1`` rows, so a large side costs a
    bounded scan.
    """
    n = small.limit(max_rows + 1).count()
    return n if n <= max_rows else None


def join_small(
    big: DataFrame, small: DataFrame, on, how: str = "inner", known_rows: int | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when its size is proven small.

    ``known_rows`` skips the count when the caller already knows the size.
    Beyond the bound the join is left to the planner (a shuffle join, with
    adaptive execution splitting skewed keys).
    """
    n = known_rows if known_rows is not None else bounded_rows(small, max_rows)
    if n is not None and n <= max_rows:
        return big.join(F.broadcast(small), on=on, how=how)
    return big.join(small, on=on, how=how)
