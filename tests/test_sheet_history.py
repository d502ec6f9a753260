"""Current ratings, score history, audits and corrections over a small sheet (made-up reports)."""

import datetime as dt
from collections import Counter

import pytest
from sheetstar.operators.profiling import current_ratings, score_history
from sheetstar.operators.star import build_star

SCHEMA = "jurisdiction string, report_date string, r1 string, io1 string, row_id long, source_file string, file_time timestamp_ntz"
SCORES = {"C": 4.0, "LC": 3.0, "PC": 2.0, "NC": 1.0}, {"HE": 4.0, "SE": 3.0, "ME": 2.0, "LE": 1.0}
VIEW = ["country", "continent", "report_date", "metric_code", "type", "score_numeric"]
REPORTS = [  # country, day, R.1, IO1, file
    ("Borduria", "2020-01-01", "C", "HE", 1), (" BORDURIA ", "2020-01-01", "PC", None, 2),
    ("borduria", "2021-01-01", "N/A", "LE", 2), ("Syldavia", "2019-05-05", "LC", "C", 1),
    ("Syldavia", "2019-05-05", "LC", "C", 1), ("Syldavia", "pending", "C", "HE", 2), (None, None, None, None, 2),
    ("Borduria", "2020-01-01", "PC", "SE", 2), ("Khemed", "2022-02-02", None, "x", 3),
]


def rows(reports):
    return [(c, d, r, io, i, f"dt/{f}.xlsx", dt.datetime(2026, 1, f)) for i, (c, d, r, io, f) in enumerate(reports)]


@pytest.fixture(scope="module")
def sheet(spark):
    return spark.createDataFrame(rows(REPORTS), SCHEMA).coalesce(1)


@pytest.fixture(scope="module")
def lookup(spark):
    return spark.createDataFrame([("Borduria", "Europe"), ("Borduria", "Asia"), ("khemed", "Asia")],
                                 "Pays string, Continent string").coalesce(1)


def scored():
    """Clean rows as (country, date, file, row_id, (R.1 score, IO1 score))."""
    out = []
    for i, (country, day, r, io, file) in enumerate(REPORTS):
        if country and day != "pending":
            date = dt.datetime.strptime(day, "%Y-%m-%d")
            out.append((country.strip().lower(), date, file, i, (SCORES[0].get(r, 0.0), SCORES[1].get(io, 0.0))))
    return sorted(out)


def test_current_ratings(sheet, lookup):
    star = build_star(sheet, lookup)
    expected = {}
    for country, date, _, _, scores in scored():
        old = expected.get(country, (None, None, None))
        expected[country] = (date, *(s or before for s, before in zip(scores, old[1:], strict=True)))
    got = {r["country"]: r for r in current_ratings(star.clean, star.layout).collect()}
    assert {c: (r["latest_report_date"], r["r1"], r["io1"]) for c, r in got.items()} == expected
    assert {c: r["n_rated"] for c, r in got.items()} == {"borduria": 2, "syldavia": 1, "khemed": 0}


def test_score_history(sheet, lookup):
    star = build_star(sheet, lookup)
    expected, position, last = [], Counter(), {}
    for country, date, _, row_id, scores in scored():
        position[country] += 1
        before = last.get((country, date), (None, None))
        expected += [(row_id, code, position[country], score, old)
                     for code, score, old in zip(("R.1", "IO1"), scores, before, strict=True)]
        last[country, date] = scores
    got = score_history(star.clean, star.layout).select("row_id", "metric_code", "position", "score_numeric", "previous_score")
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == sorted(expected, key=lambda r: r[:2])


def counted(view):
    return Counter(tuple(r) for r in view.select(VIEW).collect())
