"""The merchant directory against a plain reading of its rules."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from spendwise import reports


def most_frequent(values, missing="N/A"):
    """The most frequent value, the missing one last, ties to the least."""
    counts = Counter(values)
    return min(counts, key=lambda x: (x == missing, -counts[x], x.encode()))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_directory_matches_plain_reading(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = defaultdict(list)
    for r in reports.clean_transactions(spark, data_dir).where("merchant_id IS NOT NULL").collect():
        rows[r["merchant_id"]].append(r)
    got = {r["merchant_id"]: r for r in reports.merchant_directory(spark, data_dir).collect()}
    assert set(got) == set(rows)
    for merchant, mine in rows.items():
        form = most_frequent([r["merchant_city"].strip().lower() for r in mine], "n/a")
        city = most_frequent([r["merchant_city"].strip() for r in mine
                              if r["merchant_city"].strip().lower() == form])
        dates = [r["date"] for r in mine if r["date"] is not None]
        assert tuple(got[merchant])[1:] == (
            city, most_frequent([r["merchant_state"] for r in mine]),
            most_frequent([r["merchant_industry"] for r in mine]),
            min(dates, default=None), max(dates, default=None), len(mine))
