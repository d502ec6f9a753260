"""A hand-worked sheet: seven rows covering bad dates, padding, blank rows,
null keys, a second report and a country without facts (names are made up)."""

import datetime as dt

import pytest

from sheetstar.operators import analytics
from sheetstar.operators.cleaning import quarantine
from sheetstar.operators.headers import SheetLayoutError, sheet_layout
from sheetstar.operators.star import DuplicateLookupKeys, build_star

SHEET_SCHEMA = (
    "` Jurisdiction` string, `Report\nDate` string, `R.1` string, `R.2` string, "
    "`R.10` string, `IO1` string, row_id bigint, source_file string, file_time timestamp_ntz"
)
T0 = dt.datetime(2026, 1, 1)
ROWS = [
    ("Borduria", "pending", "C", "C", "C", "HE"),
    (" ZUBROWKA ", "03/04/2021", "C", "N/A", " lc ", "SE"),
    (None, None, None, None, None, None),
    ("Arendia", "13/04/2021", "PC", None, "HE", "le"),
    (None, "2021-01-01", "C", "C", "C", "HE"),
    ("zubrowka", "Apr 2022", "NC", "N/A", None, "C"),
    ("Borduria", "2020-06-30", "N/A", None, None, None),
]


def make_star(spark, lookup_rows, allow_duplicates=False):
    sheet = spark.createDataFrame(
        [(*r, i + 1, "f.xlsx", T0) for i, r in enumerate(ROWS)], SHEET_SCHEMA
    )
    lookup = spark.createDataFrame(lookup_rows, "Pays string, Continent string")
    star = build_star(sheet, lookup)
    star.check_lookup(allow_duplicates)
    return star


LOOKUP = [("Zubrowka", "Europe"), (" BORDURIA", "Asia")]


def test_layout_roles(spark):
    sheet = spark.createDataFrame([], SHEET_SCHEMA)
    layout = sheet_layout(sheet)
    assert layout.key == " Jurisdiction"
    assert layout.date == "Report\nDate"
    assert [(m.code, m.type) for m in layout.ordered_metrics] == [
        ("R.1", "TC"), ("R.2", "TC"), ("R.10", "TC"), ("IO1", "EFF")
    ]


def test_dimensions_and_facts(spark):
    star = make_star(spark, LOOKUP)
    dims = {tuple(r) for r in star.dim_country.collect()}
    assert dims == {("zubrowka", "Europe", 1), ("arendia", None, 2), ("borduria", "Asia", 3)}
    assert [tuple(r) for r in star.dim_metric.collect()] == [
        ("R.1", "TC", 1), ("R.10", "TC", 2), ("IO1", "EFF", 3)
    ]
    facts = sorted(tuple(r) for r in star.fact.collect())
    d = dt.datetime
    assert facts == sorted([
        (1, 1, d(2021, 3, 4), 4.0), (2, 1, d(2021, 4, 13), 2.0), (1, 1, d(2022, 4, 1), 1.0),
        (1, 2, d(2021, 3, 4), 3.0), (1, 3, d(2021, 3, 4), 3.0), (2, 3, d(2021, 4, 13), 1.0),
    ])


def test_aggregates(spark):
    view = make_star(spark, LOOKUP).view
    avg = {r["country"]: r["score_moyen"] for r in analytics.avg_score_by_country(view).collect()}
    assert avg == {"zubrowka": 2.75, "arendia": 1.5}
    top = [tuple(r) for r in analytics.top_countries(view).collect()]
    assert top == [(1, "zubrowka", 4.0), (2, "arendia", 2.0)]
    tc = analytics.avg_score_for_type(view, "TC").collect()[0]
    assert (tc["avg_score"], tc["n_facts"]) == (2.5, 4)
    none = analytics.avg_score_for_type(view, "XX").collect()[0]
    assert (none["avg_score"], none["n_facts"]) == (None, 0)


def test_duplicate_lookup_keys_multiply(spark):
    with pytest.raises(DuplicateLookupKeys):
        make_star(spark, LOOKUP + [("Zubrowka", "Asia")])
    star = make_star(spark, LOOKUP + [("Zubrowka", "Asia")], allow_duplicates=True)
    assert star.dim_country.count() == 4
    assert star.fact.count() == 10
    assert star.view.count() == 18


def test_quarantine_reasons(spark):
    sheet = spark.createDataFrame(
        [(*r, i + 1, "f.xlsx", T0) for i, r in enumerate(ROWS)], SHEET_SCHEMA
    )
    got = {r["row_id"]: r["reason"] for r in quarantine(sheet, sheet_layout(sheet)).collect()}
    assert got == {1: "bad_date", 3: "blank", 5: "null_key"}


def test_missing_columns_fail_clearly(spark):
    no_date = spark.createDataFrame([], "country string, `R.1` string, row_id bigint")
    with pytest.raises(SheetLayoutError):
        build_star(no_date, spark.createDataFrame([], "Pays string, Continent string"))
    no_metric = spark.createDataFrame([], "country string, `Report Date` string, row_id bigint")
    with pytest.raises(SheetLayoutError):
        build_star(no_metric, spark.createDataFrame([], "Pays string, Continent string"))
    clash = spark.createDataFrame([], "`a` string, ` A` string, row_id bigint")
    with pytest.raises(SheetLayoutError):
        sheet_layout(clash)


def test_header_helpers(spark):
    from sheetstar.operators.headers import normalize_headers, rename_columns

    df = spark.createDataFrame([], "` Report\nDate` string, `A   B` string, `Pays` string")
    assert normalize_headers(df).columns == ["report date", "a  b", "pays"]
    assert normalize_headers(df, collapse=False).columns == ["report\ndate", "a   b", "pays"]
    assert rename_columns(df, {"Pays": "country", "missing": "x"}, first="key").columns == [
        "key", "A   B", "country"
    ]


def test_stored_rows_give_the_same_star_without_reading_the_sheet(spark, tmp_path):
    make_star(spark, LOOKUP).sheet.write.parquet(str(tmp_path / "sheet"))
    star = build_star(spark.read.parquet(str(tmp_path / "sheet")),
                      spark.createDataFrame(LOOKUP, "Pays string, Continent string"))
    stored = star.store_rows(str(tmp_path / "rows"))
    assert sorted(stored.view.collect()) == sorted(star.view.collect())
    assert stored.rated_metrics == star.rated_metrics
    assert all("/rows/" in file for file in stored.cells.inputFiles())


def test_no_join_meets_single_cells(spark):
    # a made-up sheet of one report
    sheet = spark.createDataFrame([("Borduria", "2020-01-01", "C", "HE", 1)],
                                  "jurisdiction string, report_date string, r1 string, io1 string, row_id long")
    lookup = spark.createDataFrame([("Borduria", "Europe")], "pays string, continent string")
    star = build_star(sheet, lookup)
    for rows in (star.fact, star.view, star.ratings):
        above_unpivot = rows._jdf.queryExecution().executedPlan().toString().split("Expand", 1)[0]
        assert "Join" not in above_unpivot


def test_changes_from_added_up_ratings(spark):
    star = make_star(spark, [*LOOKUP, ("zubrowka", "Asia"), ("ZUBROWKA", None)], allow_duplicates=True)
    totals = star.totals_by_metric("country", "report_date")
    assert totals.count() < star.ratings.count()
    added_up, one_by_one = ({tuple(r) for r in analytics.score_change_between_reports(ratings).collect()}
                            for ratings in (totals, star.ratings))
    assert added_up == one_by_one
    assert ("zubrowka", "R.1", dt.datetime(2022, 4, 1), 1.0, dt.datetime(2021, 3, 4), 4.0, -3.0) in added_up
