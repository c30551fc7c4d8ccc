"""Joins of the star schema.

Small sides are broadcast only after their size has been checked; beyond the
bound the join falls back to a shuffle join that AQE may still convert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup may have to be broadcast to every executor.
BROADCAST_ROW_LIMIT = 100_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    row_limit: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Join `big` to a lookup, broadcasting the lookup only when it is proven
    small (at most `row_limit` rows, counted first)."""
    if small.limit(row_limit + 1).count() <= row_limit:
        small = F.broadcast(small)
    return big.join(small, on, how)


def enrich_states(locations: DataFrame, states: DataFrame) -> DataFrame:
    """Left join on the exact state code: unknown states keep their row with
    NULL state_name and region."""
    return join_small(locations, states.select("state", "state_name", "region"), "state", "left")


def attach_region(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Add the region of each row's state (NULL when the state is unknown)."""
    return join_small(facts, states.select("state", "region"), "state", "left")
