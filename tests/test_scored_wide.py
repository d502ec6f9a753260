"""The scored wide sheet, strict JSON bodies, zone-free minutes and impossible seconds."""

from sheetstar.functions.dates import parse_report_date
from sheetstar.operators.questions import extract_questions
from sheetstar.plans import question_jobs, sheet_jobs


def test_unrated_cells_score_zero_and_ratings_agree_with_the_long_form(spark, data_root):
    wide = sheet_jobs.ratings_scored_wide(spark, f"{data_root}/sf0.001")
    metrics = [c for c in wide.columns if c not in ("row_id", "country", "report_date")]
    cells = [r[c] for r in wide.select(metrics).collect() for c in metrics]
    assert len(metrics) == 51 and None not in cells and set(cells) <= {0.0, 1.0, 2.0, 3.0, 4.0}
    assert sum(c > 0 for c in cells) == sheet_jobs.ratings_long(spark, f"{data_root}/sf0.001").count()


def test_text_after_a_body_makes_it_malformed(spark):
    bodies = ['{"question":"x"}', ' {"question":"x"} ', '{"question":"x"} more', '{"question":"x"}}',
              '{"question":"x"},{"question":"y"}', '', None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id long, body string")
    status = {r["request_id"]: r["status"] for r in extract_questions(df).collect()}
    assert status == {0: None, 1: None, 2: 400, 3: 400, 4: 400, 5: 400, 6: 400}


def test_second_sixty_is_no_time(spark):
    df = spark.createDataFrame([("2021-03-04 10:11:59",), ("2021-03-04 10:11:60",)], "d string")
    assert [r[0] is None for r in df.select(parse_report_date(df["d"])).collect()] == [False, True]


def test_quota_minutes_do_not_depend_on_the_session_zone(spark, tmp_path):
    row = "timestamp_ntz'2026-03-29 02:30:17.5' received_at, 1L session_id, 'widget' client, '{\"question\":\"x\"}' body"
    spark.sql(f"SELECT id request_id, {row} FROM range(3)").write.parquet(f"{tmp_path}/question_requests.parquet")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        rows = question_jobs.rate_limit_minutes(spark, str(tmp_path), quota=2).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [(str(r["minute"]), r["n_calls"]) for r in rows] == [("2026-03-29 02:30:00", 3)]
