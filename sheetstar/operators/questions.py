"""Question-to-SQL batches: parse requests, build chat payloads, call a model
client on the executors, pull the SQL out of the replies and classify outcomes.

Each logged request yields exactly one outcome row; failures are values in
that row, never exceptions. Only the model call leaves the JVM: everything
else is built-in JSON (variant), string and conditional expressions.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetstar.functions.text import fold_question, strip
from sheetstar.operators.names import mentions
from sheetstar.operators.star import VIEW_COLUMNS
from sheetstar.session import stored_once

VIEW_NAME = "vw_fatf_dashboard"
# Column types of the dashboard view, in view order, as shown to the model.
VIEW_TYPES = {
    "country_id": "BIGINT",
    "country": "STRING",
    "continent": "STRING",
    "report_date": "TIMESTAMP_NTZ",
    "metric_code": "STRING",
    "type": "STRING",
    "score_numeric": "DOUBLE",
}
DEFAULT_TEMPERATURE = 0.1
DEFAULT_MAX_TOKENS = 500
DEFAULT_TIMEOUT_SECONDS = 30.0

_FENCE_SQL = "```sql"
_FENCE = "```"


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_object(v: Column) -> Column:
    return _kind(v).startswith("OBJECT")


def _is_falsy(v: Column) -> Column:
    """JSON values that count as an empty request: null, [], {}, 0, false, ""."""
    kind = _kind(v)
    number = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith(
        "DECIMAL"
    )
    return (
        v.isNull()
        | (kind == "VOID")
        | (kind == "OBJECT<>")
        | (kind.startswith("ARRAY") & (F.array_size(F.try_variant_get(v, "$", "array<variant>")) == 0))
        | (number & (F.try_variant_get(v, "$", "double") == 0))
        | ((kind == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean"))
        | ((kind == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
    )


def strict_json(text: Column) -> Column:
    """``text`` as a variant; null unless it is one JSON value and nothing else.

    The parser alone stops after the first value. Text that goes on is no
    longer valid, or no longer one element, once it stands inside brackets.
    Of repeated keys the last one counts, at every depth; the parser does so
    by a setting of the session, which this function switches on.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    one = F.array_size(F.try_variant_get(listed, "$", "array<variant>")) == 1
    return F.when(one & named.isNotNull(), F.try_parse_json(text))


def extract_questions(requests: DataFrame, body_col: str = "body") -> DataFrame:
    """Adds question, status and error from a raw JSON body.

    A null, empty or malformed body and the falsy values count as ``{}``; a
    truthy non-object gives 500 ``internal``. From an object, the
    case-sensitive key ``question`` must hold a string (else 500
    ``internal``); a missing key or a blank string gives 400
    ``empty_question``. Accepted rows keep the stripped question with null
    status and error.
    """
    requests = requests.withColumn("_json", strict_json(F.col(body_col)))
    v = F.col("_json")
    q = F.try_variant_get(v, "$.question", "variant")
    text = strip(F.try_variant_get(q, "$", "string"))
    falsy = _is_falsy(v)
    status = (
        F.when(falsy, F.lit(400))
        .when(~_is_object(v), F.lit(500))
        .when(q.isNull(), F.lit(400))
        .when(_kind(q) != "STRING", F.lit(500))
        .when(text == "", F.lit(400))
    )
    error = F.when(status == 400, F.lit("empty_question")).when(status == 500, F.lit("internal"))
    return requests.withColumns({
        "question": F.when(status.isNull(), text),
        "status": status.cast("int"),
        "error": error,
    }).drop("_json")


def accepted(questions: DataFrame) -> DataFrame:
    """Requests that passed extraction, with their folded question text."""
    return questions.filter(F.col("status").isNull()).withColumn(
        "normalized", fold_question(F.col("question"))
    )


def system_prompt() -> str:
    """Instructions sent with every question, describing the dashboard view."""
    columns = "\n".join(f"- {name} {VIEW_TYPES[name]}" for name in VIEW_COLUMNS)
    return (
        f"You write one Spark SQL query over the view {VIEW_NAME}, which has these columns:\n"
        f"{columns}\n"
        "country is lower case; type is 'TC' (technical compliance) or 'EFF' (effectiveness); "
        "score_numeric runs from 1 (weakest) to 4 (strongest).\n"
        "Answer with the SQL text only: no Markdown, no code fences, no comments, no prose. "
        "Use Spark SQL syntax. When the question is unclear, return a general SELECT over the view."
    )


def build_sql_requests(accepted_questions: DataFrame, model: str,
                       temperature: float = DEFAULT_TEMPERATURE,
                       max_tokens: int = DEFAULT_MAX_TOKENS) -> DataFrame:
    """request_id, user_content, temperature, max_tokens and the JSON payload."""
    messages = F.array(
        F.struct(F.lit("system").alias("role"), F.lit(system_prompt()).alias("content")),
        F.struct(F.lit("user").alias("role"), F.col("question").alias("content")),
    )
    payload = F.to_json(F.struct(
        F.lit(model).alias("model"),
        messages.alias("messages"),
        F.lit(float(temperature)).alias("temperature"),
        F.lit(int(max_tokens)).alias("max_tokens"),
    ))
    return accepted_questions.select(
        "request_id",
        F.col("question").alias("user_content"),
        F.lit(float(temperature)).alias("temperature"),
        F.lit(int(max_tokens)).cast("int").alias("max_tokens"),
        payload.alias("payload"),
    )


@dataclass(frozen=True)
class Reply:
    """What one model call produced: an HTTP reply or a transport failure."""

    failure: str | None  # 'timeout', 'connect_error', 'client_error', 'interrupted' or None
    http_status: int | None
    body: str | None


class ModelClient:
    """Interface of a caller-supplied model client, built once per task.

    ``complete`` receives one request row as a dict (it holds ``request_id``
    and ``payload`` at least) and returns a Reply. What it raises becomes
    the failure of that request.
    """

    def complete(self, row: dict, timeout: float) -> Reply:
        raise NotImplementedError


_REPLY_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType(), False),
    T.StructField("failure", T.StringType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
])


def failure_of(error: Exception) -> str:
    """``timeout``, ``connect_error`` or ``client_error``; HTTP libraries name their own exception types."""
    names = [c.__name__.lower() for c in type(error).__mro__]
    if any("timeout" in name for name in names):
        return "timeout"
    if isinstance(error, OSError) or any("connect" in name for name in names):
        return "connect_error"
    return "client_error"


def complete_requests(requests: DataFrame, client_factory: Callable[[], ModelClient], journal: str,
                      timeout: float = DEFAULT_TIMEOUT_SECONDS, concurrency: int = 16,
                      group_rows: int = 100) -> DataFrame:
    """At most one model call per request row, on the executors.

    ``journal`` is a folder that all executors reach. The requests are stored
    there first and called in groups of about ``group_rows``. A group is noted
    as started before its first call and its replies are stored after the
    last, so a repeated task, or a later run with the same journal, reads the
    replies instead of calling again. Requests of a group that started but
    never finished fail as ``interrupted``. All calls are made here and their
    replies stored, so the result can be used any number of times.

    Every exception of the client becomes a failure value. ``concurrency``
    tasks call at a time. Leave speculative execution off: a second copy of a
    running task would take its groups for interrupted ones.
    """
    stored = stored_once(requests, f"{journal}/requests")
    groups = max(1, -(-stored.count() // group_rows))
    clients: list[ModelClient] = []

    def call(row: dict) -> tuple:
        try:
            reply = clients[0].complete(row, timeout)
        except Exception as error:
            reply = Reply(failure_of(error), None, None)
        return int(row["request_id"]), reply.failure, reply.http_status, reply.body

    def call_group(rows: pd.DataFrame) -> pd.DataFrame:
        # Executors open the journal without Hadoop, whose name for the s3 scheme they don't know.
        folder, root = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", f"{journal}/groups"))
        path = f"{root}/{rows['call_group'].iloc[0]}"
        started, finished = folder.get_file_info([f"{path}.started", f"{path}.json"])
        if finished.type == FileType.File:
            with folder.open_input_stream(finished.path) as file:
                replies = json.loads(file.read())
        elif started.type == FileType.File:
            replies = [(int(i), "interrupted", None, None) for i in rows["request_id"]]
        else:
            if not clients:
                clients.append(client_factory())
            folder.create_dir(root)
            with folder.open_output_stream(started.path) as file:
                file.write(b"started")
            replies = [call(row) for row in rows.to_dict("records")]
            with folder.open_output_stream(f"{path}.part") as file:
                file.write(json.dumps(replies).encode())
            folder.move(f"{path}.part", finished.path)
        return pd.DataFrame(replies, columns=_REPLY_SCHEMA.names).astype({"http_status": "Int32"})

    grouped = stored.withColumn("call_group", F.pmod(F.xxhash64("request_id"), F.lit(groups)))
    replies = grouped.repartition(concurrency, "call_group").groupBy("call_group").applyInPandas(
        call_group, _REPLY_SCHEMA)
    return stored_once(replies, f"{journal}/replies")


class RecordedReplyClient(ModelClient):
    """Replays recorded replies carried on each request row.

    Rows carry ``recorded_failure``, ``recorded_status``, ``recorded_body``
    and ``has_recording``; a request without a recording fails to connect.
    """

    def complete(self, row: dict, timeout: float) -> Reply:
        if not row.get("has_recording"):
            raise ConnectionError("no recorded reply")
        status = row.get("recorded_status")
        status = None if status is None or pd.isna(status) else int(status)
        failure = row.get("recorded_failure")
        if failure == "timeout":
            raise TimeoutError("recorded timeout")
        if failure == "connect_error":
            raise ConnectionError("recorded connection failure")
        body = row.get("recorded_body")
        return Reply(None, status, None if body is None or pd.isna(body) else body)


def attach_recordings(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Requests with their recorded reply columns (one reply per request id)."""
    recorded = replies.dropDuplicates(["request_id"]).select(
        "request_id",
        F.col("failure").alias("recorded_failure"),
        F.col("http_status").alias("recorded_status"),
        F.col("body").alias("recorded_body"),
        F.lit(True).alias("has_recording"),
    )
    return requests.join(recorded, "request_id", "left")


def extract_sql(replies: DataFrame, body_col: str = "body") -> DataFrame:
    """Adds outcome ('ok', 'bad_response' or 'internal') and sql from a reply body.

    The path is choices[0].message.content. A missing key gives
    ``bad_response``; anything else that goes wrong (not JSON, wrong type,
    empty choices, null or non-text content) gives ``internal``. The SQL is
    the content stripped, with every '```sql' and then every '```' removed,
    stripped again; prose and upper-case tags stay.
    """
    replies = replies.withColumn("_json", strict_json(F.col(body_col)))
    v = F.col("_json")
    choices = F.try_variant_get(v, "$.choices", "variant")
    first = F.try_variant_get(choices, "$[0]", "variant")
    message = F.try_variant_get(first, "$.message", "variant")
    content = F.try_variant_get(message, "$.content", "variant")
    outcome = (
        F.when(v.isNull() | ~_is_object(v), F.lit("internal"))
        .when(choices.isNull(), F.lit("bad_response"))
        .when(~_kind(choices).startswith("ARRAY"), F.lit("internal"))
        .when(F.array_size(F.try_variant_get(choices, "$", "array<variant>")) == 0, F.lit("internal"))
        .when(~_is_object(first), F.lit("internal"))
        .when(message.isNull(), F.lit("bad_response"))
        .when(~_is_object(message), F.lit("internal"))
        .when(content.isNull(), F.lit("bad_response"))
        .when(_kind(content) != "STRING", F.lit("internal"))
        .otherwise(F.lit("ok"))
    )
    text = strip(F.try_variant_get(content, "$", "string"))
    cleaned = strip(F.replace(F.replace(text, F.lit(_FENCE_SQL), F.lit("")), F.lit(_FENCE), F.lit("")))
    return replies.withColumns({
        "outcome": outcome,
        "sql": F.when(outcome == "ok", cleaned),
    }).drop("_json")


def classify_outcomes(calls: DataFrame) -> DataFrame:
    """Adds status and error from failure, http_status, outcome and sql.

    Order: timeout 504, connection failure 503, upstream 401 and 429 kept,
    other upstream errors 500, then the reply's outcome; 200 only for 'ok'.
    """
    failure = F.col("failure")
    http = F.col("http_status")
    status = (
        F.when(failure == "timeout", F.lit(504))
        .when(failure == "connect_error", F.lit(503))
        .when(http == 401, F.lit(401))
        .when(http == 429, F.lit(429))
        .when(http >= 400, F.lit(500))
        .when(F.col("outcome") == "ok", F.lit(200))
        .otherwise(F.lit(500))
    )
    error = (
        F.when(failure == "timeout", F.lit("timeout"))
        .when(failure == "connect_error", F.lit("unreachable"))
        .when(http == 401, F.lit("unauthorized"))
        .when(http == 429, F.lit("rate_limited"))
        .when(http >= 400, F.lit("upstream_http"))
        .when(F.col("outcome") == "ok", F.lit(None).cast("string"))
        .otherwise(F.col("outcome"))
    )
    return calls.withColumns({
        "status": status.cast("int"),
        "error": error,
        "sql": F.when(status == 200, F.col("sql")),
    })


def answer_stability(outcomes: DataFrame) -> DataFrame:
    """Per question: n_answers, n_distinct_sql, usual_sql and agreement, the share of answers that equal it.

    Needs normalized and sql of successful answers. Equal answers are counted
    first, so a question asked very often is spread until few rows are left.
    Ties go to the smallest text.
    """
    texts = outcomes.groupBy("normalized", "sql").agg(F.count(F.lit(1)).alias("n"))
    usual = F.min(F.struct((-F.col("n")).alias("rank"), F.col("sql").alias("text"))).alias("usual")
    questions = texts.groupBy(F.col("normalized").alias("question")).agg(
        F.sum("n").alias("n_answers"), F.count(F.lit(1)).alias("n_distinct_sql"), usual)
    return questions.select("question", "n_answers", "n_distinct_sql", F.col("usual.text").alias("usual_sql"),
                            (-F.col("usual.rank") / F.col("n_answers")).alias("agreement"))


def leftover_markup(outcomes: DataFrame) -> DataFrame:
    """Flags for successful answers: empty SQL, backticks, not starting with a query."""
    sql = F.col("sql")
    return outcomes.filter(F.col("status") == 200).select(
        "request_id",
        (sql == "").alias("is_empty"),
        sql.contains("`").alias("has_backticks"),
        sql.rlike(r"(?iU)^(select|with)[\s(]").alias("starts_with_query"),
    )


def country_demand(questions: DataFrame, names: DataFrame) -> DataFrame:
    """How often accepted questions mention each name: country, n_requests, n_sessions, has_ratings.

    ``questions`` has session_id and normalized, one row per request; ``names``
    has name (folded like questions) and has_ratings, once per name. Equal
    questions of a session are counted before the search, and each text is
    searched once, so a question that fills the log costs no more than another.
    """
    asked = questions.groupBy("normalized", "session_id").agg(F.count(F.lit(1)).alias("n"))
    found = mentions(asked.select(F.col("normalized").alias("text")), names)
    per_session = asked.join(found, asked["normalized"] == found["text"]).groupBy("name", "session_id").agg(
        F.sum("n").alias("n"))
    demand = per_session.groupBy("name").agg(
        F.sum("n").alias("n_requests"), F.count("session_id").alias("n_sessions"))
    return demand.join(names, "name").select(F.col("name").alias("country"), "n_requests", "n_sessions", "has_ratings")
