"""Question-service jobs over the request log and the recorded model replies.

Each job takes (spark, data_dir) with ``question_requests.parquet`` and
``model_replies.parquet`` under ``data_dir``. The recorded replies stand in
for the hosted model: a replay client answers each accepted request with
its recorded reply, or fails to connect when none was recorded.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetstar.operators import questions as Q
from sheetstar.operators.quota import send_schedule
from sheetstar.operators.scoring import row_scores
from sheetstar.operators.sequence import last_valid_before, previous_row
from sheetstar.plans.star_jobs import load_star
from sheetstar.session import read_spread, read_table, scratch_path

DEFAULT_MODEL = "sql-generator"


def requests_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request log with one row per request_id (logged copies are identical)."""
    return read_spread(spark, data_dir, "question_requests", "request_id").dropDuplicates(
        ["request_id"]
    )


def replies_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded replies with one row per request_id (copies are identical)."""
    return read_spread(spark, data_dir, "model_replies", "request_id").dropDuplicates(
        ["request_id"]
    )


def extracted(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.extract_questions(requests_once(spark, data_dir))


def question_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return extracted(spark, data_dir).select("request_id", "question", "status", "error")


def model_request_build(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    return Q.build_sql_requests(Q.accepted(extracted(spark, data_dir)), model)


def replayed_calls(spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """One recorded model call per accepted request.

    The journal in the shared folder keeps the replies, so a recomputation of
    anything downstream reads them instead of calling the client again.
    """
    requests = Q.build_sql_requests(Q.accepted(extracted(spark, data_dir)), model)
    with_recordings = Q.attach_recordings(requests, read_table(spark, data_dir, "model_replies"))
    return Q.complete_requests(with_recordings, Q.RecordedReplyClient, scratch_path(spark, "model_calls"))


def model_call_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return replayed_calls(spark, data_dir)


def sql_answer_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    replies = replies_once(spark, data_dir).filter(
        F.col("failure").isNull() & (F.col("http_status") < 400)
    )
    return Q.extract_sql(replies).select("request_id", "outcome", "sql")


def outcome_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    answers = Q.extract_sql(replies_once(spark, data_dir))
    return Q.classify_outcomes(answers).select("request_id", "status", "error")


def batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request with its outcome: request_id, received_at,
    session_id, question, status, sql, error."""
    requests = extracted(spark, data_dir)
    rejected = requests.filter(F.col("status").isNotNull()).select(
        "request_id", "received_at", "session_id", "question", "status",
        F.lit(None).cast("string").alias("sql"), "error",
    )
    calls = Q.classify_outcomes(Q.extract_sql(replayed_calls(spark, data_dir)))
    answered = (
        requests.filter(F.col("status").isNull())
        .select("request_id", "received_at", "session_id", "question")
        .join(calls.select("request_id", "status", "sql", "error"), "request_id")
    )
    return rejected.unionByName(answered)


def question_sql_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the outcome table to the shared folder and returns it."""
    path = scratch_path(spark, "question_outcomes")
    outcomes = batch_outcomes(spark, data_dir).select("request_id", "status", "sql", "error")
    outcomes.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def request_reply_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = extracted(spark, data_dir).select(
        "request_id", F.col("status").isNull().alias("accepted")
    )
    replies = read_table(spark, data_dir, "model_replies").select("request_id").distinct()
    both = requests.join(replies.withColumn("has_reply", F.lit(True)), "request_id", "full")
    has_reply = F.coalesce(F.col("has_reply"), F.lit(False))
    accepted = F.col("accepted")
    state = (
        F.when(accepted.isNull(), F.lit("orphan_reply"))
        .when(accepted & has_reply, F.lit("answered"))
        .when(accepted, F.lit("missing_reply"))
        .when(has_reply, F.lit("unexpected_reply"))
        .otherwise(F.lit("not_called"))
    )
    return both.select("request_id", "accepted", has_reply.alias("has_reply"), state.alias("state"))


def outcome_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = batch_outcomes(spark, data_dir)
    return outcomes.groupBy(F.to_date("received_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct("session_id").alias("n_sessions"),
    )


def latency_percentiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    calls = replies_once(spark, data_dir).filter(F.col("failure").isNull())
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], 10_000)
    return calls.groupBy(F.to_date("replied_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_calls"), q.alias("_q")
    ).select(
        "day", "n_calls",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p95"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def top_questions(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    questions = Q.accepted(extracted(spark, data_dir))
    counts = questions.groupBy(F.col("normalized").alias("question")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct("session_id").alias("n_sessions"),
    )
    order = [F.col("n_requests").desc(), F.col("question").asc()]
    best = counts.orderBy(*order).limit(k)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "question", "n_requests", "n_sessions",
    )


def rate_limit_minutes(spark: SparkSession, data_dir: str, quota: int = 30) -> DataFrame:
    questions = Q.accepted(extracted(spark, data_dir))
    # Taking the seconds off keeps the time free of any zone; date_trunc would pass through the session's.
    minute = F.col("received_at") - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), F.col("received_at")))
    return (
        questions.groupBy(minute.alias("minute"))
        .agg(F.count(F.lit(1)).alias("n_calls"))
        .filter(F.col("n_calls") > quota)
    )


def repeated_question_submissions(spark: SparkSession, data_dir: str,
                                  window_seconds: float = 60.0) -> DataFrame:
    questions = Q.accepted(extracted(spark, data_dir))
    with_prev = previous_row(
        questions,
        ["session_id"],
        ["received_at", "request_id"],
        ["request_id", "normalized", "received_at"],
        bucket=F.date_trunc("hour", F.col("received_at")),
    )
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_received_at"), F.col("received_at")) / 1e6
    return (
        with_prev.filter(
            (F.col("prev_normalized") == F.col("normalized")) & (gap <= window_seconds)
        )
        .select(
            "request_id", "session_id",
            F.col("prev_request_id").alias("previous_request_id"),
            gap.cast("double").alias("gap_seconds"),
        )
    )


def session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = extracted(spark, data_dir).withColumn(
        "normalized", F.when(F.col("status").isNull(), Q.fold_question(F.col("question")))
    )
    return requests.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status").isNull()).alias("n_accepted"),
        F.count_distinct("normalized").alias("n_distinct_questions"),
        F.min("received_at").alias("first_at"),
        F.max("received_at").alias("last_at"),
    )


def answer_cache_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = batch_outcomes(spark, data_dir).filter(F.col("question").isNotNull())
    outcomes = outcomes.withColumn("normalized", Q.fold_question(F.col("question")))
    cacheable = (F.col("status") == 200) & (F.col("sql") != "")
    found = last_valid_before(
        outcomes,
        ["normalized"],
        ["received_at", "request_id"],
        cacheable,
        ["request_id", "sql"],
        bucket=F.to_date("received_at"),
    )
    return found.select(
        "request_id",
        F.col("last_request_id").alias("cached_from"),
        F.col("last_sql").alias("cached_sql"),
    )


def answer_stability_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the model's answers to each question agree."""
    answers = batch_outcomes(spark, data_dir).filter((F.col("status") == 200) & (F.col("sql") != ""))
    return Q.answer_stability(answers.withColumn("normalized", Q.fold_question(F.col("question"))))


def question_send_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each accepted question may go to the model under its quota of 30 a minute."""
    return send_schedule(Q.accepted(extracted(spark, data_dir)))


def question_country_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which countries people ask about, and whether the dashboard has ratings for them."""
    star = load_star(spark, data_dir)
    rated = F.exists(row_scores(star.layout), lambda score: score > 0)
    names = star.clean.select(F.col("country").alias("name"), rated.alias("has_ratings")).unionByName(
        star.lookup_keyed.select(F.col("lookup_key").alias("name"), F.lit(False).alias("has_ratings")))
    names = names.groupBy(Q.fold_question(F.col("name")).alias("name")).agg(
        F.bool_or("has_ratings").alias("has_ratings")).where("name != ''").checkpoint()
    return Q.country_demand(Q.accepted(extracted(spark, data_dir)), names)


def answer_leftover_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.leftover_markup(batch_outcomes(spark, data_dir))


def approx_distinct_questions_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct questions per day.

    The distinct count is exact: (day, question) pairs collapse map-side
    because questions repeat heavily, while HyperLogLog estimates miss a 5%
    bound on days with only a handful of questions.
    """
    questions = Q.accepted(extracted(spark, data_dir))
    return questions.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct("normalized").alias("n_distinct_questions"),
    )
