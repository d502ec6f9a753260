"""Request bodies and model replies below are made up for the tests."""

import datetime as dt
import json
import random
import shutil

from pyspark.sql import functions as F

from sheetstar.operators import questions as Q
from sheetstar.operators.quota import send_schedule

FENCED = "```sql\nSELECT 1\n```"
UPPER = "```SQL\nSELECT 1\n```"


def reply(content):
    return json.dumps({"choices": [{"message": {"role": "assistant", "content": content}}]})


BODIES = [
    ('{"question": " top 5 "}', None, None, "top 5"),
    ('{"question": "x"}', None, None, "x"),
    ('{"question": " "}', 400, "empty_question", None),
    ('{"query": "x"}', 400, "empty_question", None),
    ("[]", 400, "empty_question", None),
    ("{bad", 400, "empty_question", None),
    ("{}", 400, "empty_question", None),
    ("0", 400, "empty_question", None),
    ("false", 400, "empty_question", None),
    ("null", 400, "empty_question", None),
    ('""', 400, "empty_question", None),
    (None, 400, "empty_question", None),
    ("", 400, "empty_question", None),
    ('{"question": 5}', 500, "internal", None),
    ('{"question": null}', 500, "internal", None),
    ('{"question": ["a"]}', 500, "internal", None),
    ("[1]", 500, "internal", None),
    ("true", 500, "internal", None),
    ("3", 500, "internal", None),
    ('"text"', 500, "internal", None),
    ('{"Question": "x"}', 400, "empty_question", None),
    ('{"question": "été \U0001F4CA\\n"}', None, None, "été \U0001F4CA"),
]


def test_extract_questions(spark):
    df = spark.createDataFrame([(i, b[0]) for i, b in enumerate(BODIES)], "request_id long, body string")
    got = {r["request_id"]: (r["status"], r["error"], r["question"])
           for r in Q.extract_questions(df).collect()}
    for i, (body, status, error, question) in enumerate(BODIES):
        assert got[i] == (status, error, question), body


REPLIES = [
    (None, 200, reply(FENCED), 200, None, "SELECT 1"),
    (None, 200, reply(UPPER), 200, None, "SQL\nSELECT 1"),
    (None, 200, reply("Voici :\n" + FENCED), 200, None, "Voici :\n\nSELECT 1"),
    (None, 200, reply("   "), 200, None, ""),
    ("timeout", None, None, 504, "timeout", None),
    ("connect_error", None, None, 503, "unreachable", None),
    (None, 401, '{"error": {}}', 401, "unauthorized", None),
    (None, 429, '{"error": {}}', 429, "rate_limited", None),
    (None, 502, "<html>bad gateway</html>", 500, "upstream_http", None),
    (None, 200, "{}", 500, "bad_response", None),
    (None, 200, '{"choices": [{}]}', 500, "bad_response", None),
    (None, 200, '{"choices": [{"message": {}}]}', 500, "bad_response", None),
    (None, 200, '{"choices": []}', 500, "internal", None),
    (None, 200, reply(None), 500, "internal", None),
    (None, 200, "<html>", 500, "internal", None),
    (None, 200, '[{"choices": []}]', 500, "internal", None),
    (None, 200, '{"choices": "abc"}', 500, "internal", None),
]


def test_extract_and_classify(spark):
    df = spark.createDataFrame(
        [(i, r[0], r[1], r[2]) for i, r in enumerate(REPLIES)],
        "request_id long, failure string, http_status int, body string",
    )
    got = {r["request_id"]: (r["status"], r["error"], r["sql"])
           for r in Q.classify_outcomes(Q.extract_sql(df)).collect()}
    for i, (_, _, body, status, error, sql) in enumerate(REPLIES):
        assert got[i] == (status, error, sql), body


class HttpLibraryTimeout(Exception):
    pass


class CountingClient(Q.ModelClient):
    """Notes every call in a file below the folder that its requests name."""

    def complete(self, row, timeout):
        with open(f"{row['payload']}/{row['request_id']}", "a") as calls:
            calls.write("x")
        if row["request_id"] < 4:
            raise [TimeoutError(), ConnectionError(), HttpLibraryTimeout(), ValueError("odd")][row["request_id"]]
        return Q.Reply(None, 200, reply("SELECT " + str(row["request_id"])))


def test_each_request_is_called_once_at_most(spark, tmp_path):
    counts, journal = tmp_path / "counts", tmp_path / "journal"
    counts.mkdir()
    df = spark.range(0, 30).select(F.col("id").alias("request_id"), F.lit(str(counts)).alias("payload"))

    def replies():
        calls = Q.complete_requests(df, CountingClient, str(journal), concurrency=3, group_rows=5)
        return {r["request_id"]: r for r in calls.collect()}

    first = replies()
    assert [first[i]["failure"] for i in range(5)] == ["timeout", "connect_error", "timeout", "client_error", None]
    assert len(first) == 30 and first[5]["http_status"] == 200 and first[5]["body"] == reply("SELECT 5")
    assert replies() == first
    # both sides of a join read stored replies; a second run of the calls would show here
    calls = Q.complete_requests(df, CountingClient, str(journal), concurrency=3, group_rows=5)
    assert calls.join(calls.select("request_id", F.col("body").alias("again")), "request_id").where(
        F.col("body").eqNullSafe(F.col("again"))).count() == 30
    shutil.rmtree(journal / "replies")
    # a group whose replies were never stored was interrupted; it isn't called again
    lost = next((journal / "groups").glob("*.json"))
    n_lost = len(json.loads(lost.read_text()))
    lost.unlink()
    assert sum(r["failure"] == "interrupted" for r in replies().values()) == n_lost
    assert sorted(c.read_text() for c in counts.iterdir()) == ["x"] * 30


def test_the_last_of_repeated_keys_counts(spark):
    bodies = ['{"question":"a","question":"b"}', '{"question":"x","o":{"a":1,"a":{"b":2,"b":[{"c":1,"c":2}]}}}', '{"question":1,"x":{"y":2},"question":"b"}',
              '{"question":"a","question":"b"} and more', '{"question":"a","question":"b"}],[{"v":1}']
    df = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    got = [r["question"] for r in Q.extract_questions(df).orderBy("request_id").collect()]
    assert got == ["b", "x", "b", None, None]
    twice = '{"choices":[],' + reply("SELECT 1")[1:]
    assert Q.extract_sql(spark.createDataFrame([(twice,)], "body string")).first()["sql"] == "SELECT 1"


def test_payload_shape(spark):
    df = spark.createDataFrame([(1, "score moyen TC", None)], "request_id long, question string, status int")
    row = Q.build_sql_requests(df, "m").collect()[0]
    payload = json.loads(row["payload"])
    assert payload["model"] == "m" and payload["temperature"] == 0.1 and payload["max_tokens"] == 500
    assert [m["role"] for m in payload["messages"]] == ["system", "user"]
    assert "vw_fatf_dashboard" in payload["messages"][0]["content"]
    assert payload["messages"][1]["content"] == "score moyen TC"


def test_send_schedule_equals_a_queue(spark):
    rng = random.Random(8)
    start = dt.datetime(2026, 3, 1, 23, 50)
    arrivals = [start + dt.timedelta(seconds=rng.choice([0, 30, 59.5, 200, 90_000]) + rng.randint(0, 300)) for _ in range(300)]
    requests = sorted((at, i) for i, at in enumerate(arrivals))
    expected, minute, used = {}, dt.datetime.min, 0
    for at, i in requests:
        own = at.replace(second=0, microsecond=0)
        if own > minute:
            minute, used = own, 0
        elif used == 7:
            minute, used = minute + dt.timedelta(minutes=1), 0
        used += 1
        expected[i] = (minute, used, (minute - own) // dt.timedelta(minutes=1))
    df = spark.createDataFrame([(i, at) for at, i in requests], "request_id long, received_at timestamp_ntz")
    got = {r[0]: tuple(r)[1:] for r in send_schedule(df, quota=7).collect()}
    assert got == expected and max(wait for _, _, wait in got.values()) > 5
    assert send_schedule(df.limit(0)).count() == 0


def test_answer_stability(spark):
    answers = [("a", "S 1"), ("a", "S 2"), ("a", "S 2"), ("a", "s 2"), ("b", "z"), ("b", "y")]
    found = Q.answer_stability(spark.createDataFrame(answers, "normalized string, sql string"))
    assert {tuple(r) for r in found.collect()} == {("a", 4, 3, "S 2", 0.5), ("b", 2, 2, "y", 0.5)}
