"""Nearest spellings, mentioned names and deficiency periods against plain Python (all names and texts made up)."""

import random
import unicodedata
from itertools import pairwise

from sheetstar.operators.names import mentions, nearest_names
from sheetstar.operators.profiling import deficiency_periods
from sheetstar.operators.questions import country_demand
from sheetstar.operators.star import build_star


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last = [i]
        for j, y in enumerate(b, 1):
            last.append(min(row[j] + 1, last[-1] + 1, row[j - 1] + (x != y)))
        row = last
    return row[-1]


def test_nearest_names_equal_a_search_of_all(spark, monkeypatch):
    monkeypatch.setattr("sheetstar.operators.names.BLOCK_NAMES", 20)
    draw = random.Random(5)
    names = ["".join(draw.choices("abcé😀 ", k=draw.randint(1, 12))) for _ in range(150)]
    texts = ["", "x", "abc", "a" * 40, *("".join(draw.choices("abcéx", k=draw.randint(1, 14))) for _ in range(150))]
    got = nearest_names(spark.createDataFrame([(t,) for t in [*texts, None, "abc"]], "text string"),
                        spark.createDataFrame([(n,) for n in [*names, names[0], None, ""]], "name string"))
    expected = {(t, *min((edits(t, n), n.encode()) for n in names)) for t in texts}
    rows = [(r["text"], r["distance"], r["suggestion"].encode()) for r in got.collect()]
    assert len(rows) == len(set(texts)) and set(rows) == expected


def test_nearest_name_without_names(spark):
    texts = spark.createDataFrame([("a",)], "text string")
    none = spark.createDataFrame([(None,), ("",)], "name string")
    assert [tuple(r) for r in nearest_names(texts, none).collect()] == [("a", None, None)]


def mentioned(text, name):
    def joins(c):
        return unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"
    at = text.find(name)
    while at >= 0:
        around = text[max(at - 1, 0):at] + text[at + len(name):at + len(name) + 1]
        if not any(map(joins, around)):
            return True
        at = text.find(name, at + 1)
    return False


NAMES = ["san theodoros", "san", "nuevo rico", "côte d'or", "são rico", "x*", "*", "a.b (c)", r"q\e", "borduria"]
TEXTS = ["score of san theodoros?", "santa, san", "nuevo rico2 nuevo rico", "la côte d'or!", "cote d'or", "max* x*", "5*3",
         "(a.b (c))", r"is q\e ok", "aborduria", "_borduria_", "san  theodoros", "", "são ricoé"]


def test_mentions_equal_a_search_for_every_name(spark):
    found = mentions(spark.createDataFrame([(t,) for t in [*TEXTS, TEXTS[0], None]], "text string"),
                     spark.createDataFrame([(n,) for n in [*NAMES, "san", "", None]], "name string"))
    expected = [(t, n) for t in TEXTS for n in NAMES if mentioned(t, n)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_country_demand_counts_requests_and_sessions(spark):
    asked = [(1, "san or borduria"), (1, "san or borduria"), (2, "san san"), (2, "nothing"), (3, "borduria")]
    got = country_demand(spark.createDataFrame(asked, "session_id long, normalized string"),
                         spark.createDataFrame([("san", True), ("borduria", False), ("x", True)],
                                               "name string, has_ratings boolean"))
    assert sorted(map(tuple, got.collect())) == [("borduria", 3, 2, False), ("san", 3, 2, True)]


def test_deficiency_periods_equal_a_walk_over_reports(spark):
    draw = random.Random(9)
    days = [f"20{y:02}-0{m}-11" for y in range(10, 22) for m in (1, 6)]
    reports = [(f" Land{c} ", day, draw.choice(["C", "LC", "PC", "NC", None]), draw.choice(["HE", "LE", "?"]))
               for c in range(6) for day in days for _ in range(draw.randint(0, 2))]
    rows = [(*r, i) for i, r in enumerate(reports)]
    sheet = spark.createDataFrame(
        rows, "jurisdiction string, report_date string, r1 string, io1 string, row_id long"
    ).selectExpr("*", "'f' as source_file", "timestamp_ntz'2026-01-01' as file_time")
    star = build_star(sheet, spark.createDataFrame([("land1", "Europe")], "Pays string, Continent string"))
    scores = {"C": 4, "LC": 3, "PC": 2, "NC": 1, "HE": 4, "LE": 1}
    expected = set()
    for column, metric in ((2, "R.1"), (3, "IO1")):
        latest = {(r[0].strip().lower(), r[1]): scores.get(r[column]) for r in rows}
        for country in {c for c, _ in latest}:
            rated = [(day, s) for (c, day), s in sorted(latest.items()) if c == country and s]
            run = []
            for (day, score), (following, after) in pairwise([*rated, (None, None)]):
                if score <= 2:
                    run.append((day, score))
                    if after is None or after > 2:
                        expected.add((country, metric, run[0][0], following, len(run), min(s for _, s in run)))
                        run = []
    got = deficiency_periods(star.clean, star.layout).collect()
    assert len(got) == len(expected) and expected == {
        (r["country"], r["metric_code"], str(r["start_date"])[:10], r["end_date"] and str(r["end_date"])[:10],
         r["n_reports"], r["worst_score"]) for r in got}
    assert all(r["days"] == (r["end_date"] and (r["end_date"] - r["start_date"]).days) for r in got)
