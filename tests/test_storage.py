"""Tables made of Parquet files that were written apart. The rows are made up for the tests."""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from spendwise.sources import storage


def test_union_of_parts_by_column_name(spark, workdir):
    folder = os.path.join(workdir, "parts")
    os.mkdir(folder)
    parts = {
        "a.parquet": {"year": [2019, 2019], "total": [1.5, 1.5], "gender": ["Female", "Female"]},
        "b.parquet": {"gender": ["Male", None], "year": [2020, 2019]},
        "c.parquet": {"year": [2019], "total": [1.5], "gender": ["Female"], "note": ["late"]},
        "d.parquet.tmp": {"year": [1900]},
    }
    for name, columns in parts.items():
        pd.DataFrame(columns).to_parquet(os.path.join(folder, name))
    found = storage.read_parquet_parts(spark, folder)
    assert set(found.columns) == {"year", "total", "gender", "note"}
    rows = sorted((tuple(r) for r in found.select("year", "total", "gender", "note").collect()), key=str)
    assert rows == sorted([(2019, 1.5, "Female", None)] * 2 + [
        (2020, None, "Male", None), (2019, None, None, None), (2019, 1.5, "Female", "late")], key=str)


def test_folder_without_parts_fails(spark, workdir):
    with open(os.path.join(workdir, "notes.txt"), "w", encoding="utf-8") as file:
        file.write("no table")
    with pytest.raises(AnalysisException):
        storage.read_parquet_parts(spark, workdir)
