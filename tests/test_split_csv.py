"""CSV files read in parts, against Python's reader. The records are made up for the tests."""

from __future__ import annotations

import csv
import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendwise.sources import split_csv, tables

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("place", T.StringType()),
                       T.StructField("note", T.StringType()), T.StructField("n", T.IntegerType())])
TEXTS = ["plain", "a, b", 'say "hi"', "two\nlines", '"\n"', "\n\n,\n", ",", "end\n", "x" * 300,
         "Lake, \"Upper\"\nShore", "1,2,3\n4,5,6", "carriage\r\nreturn"]


def write(path, rows, line_end="\n"):
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(["id", "place", "a note\nin two lines", "n"])
        writer.writerows(rows)


@pytest.fixture()
def small_parts(spark):
    """Files are cut into parts of a few hundred bytes."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = {name: spark.conf.get(name) for name in names}
    spark.conf.set(names[0], "300")
    spark.conf.set(names[1], "0")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("seed", range(3))
def test_parts_that_start_inside_fields(spark, workdir, small_parts, seed, line_end):
    random.seed(seed)
    rows = [(i, random.choice(TEXTS), random.choice(TEXTS), i % 7) for i in range(400)]
    for name, some in (("a.csv", rows[:250]), ("b.csv", rows[250:])):
        write(os.path.join(workdir, name), some, line_end)
    read = tables.read_csv(spark, workdir, SCHEMA)
    assert sorted(tuple(r) for r in read.collect()) == rows
    assert read.rdd.getNumPartitions() > 20


def test_a_field_longer_than_several_parts(spark, workdir, small_parts):
    rows = [(1, "short", "x", 1), (2, "line\n" * 500, 'quote " and\n' * 100, 2), (3, "short", "y", 3)]
    write(os.path.join(workdir, "long.csv"), rows)
    assert sorted(tuple(r) for r in tables.read_csv(spark, workdir, SCHEMA).collect()) == rows


def test_files_without_line_breaks_stay_in_the_jvm(spark, workdir, small_parts):
    with open(os.path.join(workdir, "plain.csv"), "w", encoding="utf-8") as file:
        file.write("id,place,note,n\n" + "".join(f'{i},"a, b",O"Fallon,{i}\n' for i in range(100)))
    read = tables.read_csv(spark, workdir, SCHEMA)
    assert "MapInArrow" not in read._jdf.queryExecution().executedPlan().toString()
    assert sorted(tuple(r) for r in read.collect()) == [(i, "a, b", 'O"Fallon', i) for i in range(100)]
    assert read.rdd.getNumPartitions() > 3


def test_bad_short_and_long_records(spark, workdir):
    with open(os.path.join(workdir, "bad.csv"), "w", encoding="utf-8") as file:
        file.write('id,place,note,n\nx,"two\nlines",,\n2,short\n\n3,a,"",4,extra\n4,last,b,5')
    assert sorted((tuple(r) for r in tables.read_csv(spark, workdir, SCHEMA).collect()), key=str) == [
        (2, "short", None, None), (3, "a", "", 4), (4, "last", "b", 5), (None, "two\nlines", None, None)]


@pytest.mark.parametrize("line, opens, stays", [
    ("a,b", False, True), ('a,"b', True, False), ('a,"b"', False, False), ('"a""', True, False), ('a"b,c', False, False),
    ('"a","b""c', True, True), ('x","y', True, True), ('""', False, True), ("", False, True), ('"', True, False)])
def test_line_ends(spark, line, opens, stays):
    found = spark.createDataFrame([(line,)], "line string").select(
        split_csv.opens_field(F.col("line")), split_csv.stays_inside(F.col("line"))).first()
    assert tuple(found) == (opens, stays)
