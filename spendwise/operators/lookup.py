"""Dimension lookups: left joins of a fact table to a keyed dimension.

A broadcast is forced only for a side whose size has been checked. For the
category lookup, the check is a bounded row count (``limit(n + 1).count()``
reads at most ``n + 1`` rows of a tiny table). For cardholders and cards,
which grow with the data, no hint is given: Spark broadcasts them while its
size estimate is under ``spark.sql.autoBroadcastJoinThreshold``, adaptive
execution re-checks the measured size at run time, and beyond that the join
is a shuffled sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is broadcast on request (rows are short: a code and a name).
MAX_BROADCAST_ROWS = 200_000


def checked_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def lookup(fact: DataFrame, dim: DataFrame, on: Column | str | list[str],
           broadcast_dim: bool = False) -> DataFrame:
    """Left join ``fact`` to ``dim``; fact rows without a match keep NULL dimension columns.

    A dimension key that repeats multiplies the matching fact rows.
    """
    side = checked_broadcast(dim) if broadcast_dim else dim
    return fact.join(side, on, "left")
