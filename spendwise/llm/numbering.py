"""Numbering the rows of each group in order, however large a group is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.llm.inputs import stored


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, from 0 in each ``group`` by ``order``, NULLs first.

    ``group`` is a text column without NULLs. Rows are sorted into ranges, so a large group is
    spread over many tasks. Each range is numbered on its own; only its first group can have
    begun in an earlier range, so one number per range corrects the places. ``rows`` are stored
    first, because Spark reads them once more to choose the ranges.
    """
    rows = stored(rows, "unnumbered")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, first, last, seen = TaskContext.get().partitionId(), None, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch[group]
            changes = pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1))
            starts = np.append(0, np.flatnonzero(changes.to_numpy(zero_copy_only=False)) + 1)
            sizes = np.diff(np.append(starts, len(keys)))
            place = np.arange(len(keys)) - np.repeat(starts, sizes)
            if keys[0].as_py() == last:
                place[:sizes[0]] += seen
            first = keys[0].as_py() if first is None else first
            last, seen = keys[-1].as_py(), int(place[-1]) + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(keys), shard)), pc.equal(keys, first), pa.array(place)],
                [*batch.schema.names, "_shard", "_continued", "_place"])

    columns = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in rows.schema)
    ranges = stored(
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .mapInArrow(number, f"{columns}, _shard bigint, _continued boolean, _place bigint"), "numbered")
    # One row per range.
    ends = (ranges.groupBy("_shard")
            .agg(F.min(group).alias("first"), F.max(F.struct(F.col(group).alias("key"), "_place")).alias("last"))
            .orderBy("_shard").collect())
    before, key, n = [], None, 0
    for end in ends:
        offset = n if end["first"] == key else 0
        before.append((end["_shard"], True, offset))
        n = end["last"]["_place"] + 1 + (offset if end["last"]["key"] == end["first"] else 0)
        key = end["last"]["key"]
    offsets = rows.sparkSession.createDataFrame(before, "_shard bigint, _continued boolean, _before bigint")
    return ranges.join(F.broadcast(offsets), ["_shard", "_continued"], "left").select(
        *rows.columns, (F.col("_place") + F.coalesce("_before", F.lit(0))).alias("place"))
