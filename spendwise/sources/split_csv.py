"""Reading large CSV files with many tasks, also where quoted fields hold line breaks.

Spark cuts a text file into parts anywhere. A task that starts in the middle can't tell whether its
first line begins a record or continues a quoted field. Each line therefore says how it ends in
both cases: inside a quoted field or not. Put together per part, that gives the state in which every
part starts. Then each task joins the lines of its own records, and the few records that run from
one part into the next are put together by a small grouping.

Files without line breaks in fields, the usual case, are recognised first and need none of this:
every line is a record and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Complete fields, each with its comma, and then a quoted field that the line doesn't close.
OPEN_FIELD = (r'^(?:(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|[^",][^,]*+|),)*+'
              r'"[^"]*+(?:""[^"]*+)*+\z')
PIECES = "file string, owner bigint, part bigint, text string"


class Start(NamedTuple):
    """How a file part starts: inside a field or not, and the part in which that record began."""

    inside: bool
    owner: int


def opens_field(line: Column) -> Column:
    """Whether a line that begins a record ends inside a quoted field."""
    return F.contains(line, F.lit('"')) & line.rlike(OPEN_FIELD)


def stays_inside(line: Column) -> Column:
    """Whether a line that starts inside a quoted field also ends inside one."""
    return ~F.contains(line, F.lit('"')) | F.concat(F.lit('"'), line).rlike(OPEN_FIELD)


def line_starts(opens: np.ndarray, stays: np.ndarray, inside: bool) -> tuple[np.ndarray, bool]:
    """For consecutive lines, whether each starts inside a field, and whether the last one ends so."""
    # Only these lines can change the state.
    changing = np.flatnonzero(opens | ~stays)
    states = [inside]
    for i in changing.tolist():
        states.append(bool(stays[i] if states[-1] else opens[i]))
    return np.repeat(states, np.diff(np.r_[0, changing + 1, len(opens)])), states[-1]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    """The batches of a task by (file, part), in order; a batch never spans two parts."""

    def cut() -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
        for batch in batches:
            files, parts = batch["file"].dictionary_encode(), batch["part"].to_numpy()
            codes = files.indices.to_numpy()
            edges = np.flatnonzero((np.diff(codes) != 0) | (np.diff(parts) != 0)) + 1
            for a, b in zip([0, *edges], [*edges, len(parts)]):
                if a < b:
                    yield (files.dictionary[int(codes[a])].as_py(), int(parts[a])), batch.slice(a, b - a)

    for key, group in groupby(cut(), key=lambda x: x[0]):
        yield key, (batch for _, batch in group)


def _flags(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch[c].to_numpy(zero_copy_only=False) for c in ("opens", "stays"))


def part_starts(lines: DataFrame) -> dict[tuple[str, int], Start]:
    """How every file part starts. One small row per part comes to the driver."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, part), own in _parts(batches):
            inside, begins = [False, True], [False, False]
            for batch in own:
                for case in (0, 1):
                    starts, inside[case] = line_starts(*_flags(batch), inside[case])
                    begins[case] |= not starts.all()
            yield pa.RecordBatch.from_pylist(
                [{"file": file, "part": part, "inside": inside, "begins": begins}])

    found = lines.select("file", "part", "opens", "stays").mapInArrow(
        ends, "file string, part bigint, inside array<boolean>, begins array<boolean>")
    out: dict[tuple[str, int], Start] = {}
    for _, parts in groupby(sorted(found.collect(), key=lambda r: (r["file"], r["part"])), lambda r: r["file"]):
        start = Start(False, 0)
        for row in parts:
            out[row["file"], row["part"]] = start
            start = Start(row["inside"][start.inside], row["part"] if row["begins"][start.inside] else start.owner)
    return out


def joined_records(lines: DataFrame) -> DataFrame:
    """``text`` of every record but the files' headers, line breaks included.

    ``lines`` are those of files in order, with the columns file, part, text, opens and stays.
    """
    plan = part_starts(lines)
    starts = lines.sparkSession.sparkContext.broadcast(plan)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, part), own in _parts(batches):
            start = starts.value[file, part]
            inside, owner = start.inside, start.owner if start.inside else None
            in_header, pending = part == 0, []
            for batch in own:
                within, inside = line_starts(*_flags(batch), inside)
                # Lines between two starts are whole records. What the last line begins may go on.
                whole = np.append(~within[:-1] & ~within[1:], False)
                whole[0] &= not in_header
                texts, records = batch["text"], []
                for i in np.flatnonzero(~whole).tolist():
                    if pending and not within[i]:
                        if not in_header:
                            records.append((owner, "\n".join(pending)))
                        in_header, pending, owner = False, [], None
                    pending.append(texts[i].as_py())
                found = [pa.array([x[0] for x in records], pa.int64()), pa.array([x[1] for x in records], pa.string())]
                yield batch_of(file, part, *found)
                singles = texts.filter(pa.array(whole))
                yield batch_of(file, part, pa.nulls(len(singles), pa.int64()), singles)
            if pending and not in_header:
                # A record that this part leaves open belongs to the part in which it began.
                owner = part if inside and owner is None else owner
                yield batch_of(file, part, pa.array([owner], pa.int64()), pa.array(["\n".join(pending)]))

    def batch_of(file: str, part: int, owners: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        n = len(texts)
        return pa.RecordBatch.from_arrays(
            [pa.repeat(file, n), owners, pa.repeat(part, n), texts], ["file", "owner", "part", "text"])

    found = lines.mapInArrow(join, PIECES)
    if not any(start.inside for start in plan.values()):
        return found.select("text")
    pieces = (found.where("owner IS NOT NULL").groupBy("file", "owner")
              .agg(F.array_sort(F.collect_list(F.struct("part", "text"))).alias("pieces")))
    return found.where("owner IS NULL").select("text").union(
        pieces.select(F.array_join("pieces.text", "\n")))


def read_split_csv(spark: SparkSession, path: str, schema: StructType, options: dict[str, str]) -> DataFrame:
    """The CSV files at ``path``, each with a header, as columns of ``schema`` (bound by position)."""
    value = F.col("value")
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        value.alias("text"), opens_field(value).alias("opens"), stays_inside(value).alias("stays"))
    # A carriage return within a line would end it for Spark's own reader.
    if lines.where(F.col("opens") | F.col("text").rlike(r"\r(?!\z)")).isEmpty():
        return spark.read.options(**options).option("header", True).schema(schema).csv(path)
    fields = ", ".join(f"`{x.name}` {x.dataType.simpleString()}" for x in schema)
    return (joined_records(lines).select(F.regexp_replace("text", r"\r\z", "").alias("text")).where("text != ''")
            .select(F.from_csv("text", F.lit(fields), options).alias("row")).select("row.*"))
