"""Approximate and sampled results checked against exact values and their laws."""

import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from sheetstar.operators import questions as Q
from sheetstar.plans import question_jobs, sheet_jobs, star_jobs


def _rank_ok(sorted_values, value, q, tolerance):
    n = len(sorted_values)
    exact_rank = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return ranks and min(abs(r - exact_rank) for r in ranks) <= tolerance * n + 1


def test_score_quantiles(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    view = star_jobs.load_star(spark, data_dir).view
    values = defaultdict(list)
    for r in view.select("metric_code", "score_numeric").collect():
        values[r[0]].append(r[1])
    for r in star_jobs.approx_score_quantiles_by_metric(spark, data_dir).collect():
        v = sorted(values[r["metric_code"]])
        assert r["n_facts"] == len(v)
        for q, got in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert _rank_ok(v, got, q, 0.01)


def test_countries_per_metric(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    view = star_jobs.load_star(spark, data_dir).view
    exact = {r[0]: r[1] for r in view.groupBy("metric_code").agg(F.count_distinct("country")).collect()}
    for r in star_jobs.approx_countries_per_metric(spark, data_dir).collect():
        assert abs(r["n_countries"] - exact[r["metric_code"]]) <= 0.05 * exact[r["metric_code"]]


def test_distinct_questions_daily(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    accepted = Q.accepted(question_jobs.extracted(spark, data_dir))
    exact = {r[0]: r[1] for r in accepted.groupBy(F.to_date("received_at"))
             .agg(F.count_distinct("normalized")).collect()}
    for r in question_jobs.approx_distinct_questions_daily(spark, data_dir).collect():
        assert abs(r["n_distinct_questions"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_latency_percentiles(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    calls = question_jobs.replies_once(spark, data_dir).filter(F.col("failure").isNull())
    values = defaultdict(list)
    for r in calls.select(F.to_date("replied_at"), "latency_ms").collect():
        values[r[0]].append(r[1])
    for r in question_jobs.latency_percentiles_daily(spark, data_dir).collect():
        v = sorted(values[r["day"]])
        assert r["n_calls"] == len(v)
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            assert _rank_ok(v, got, q, 0.01)


def test_report_sample_laws(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    first = {tuple(r) for r in sheet_jobs.report_sample_by_continent(spark, data_dir, 0.1, 3).collect()}
    again = {tuple(r) for r in sheet_jobs.report_sample_by_continent(spark, data_dir, 0.1, 3).collect()}
    other = {tuple(r) for r in sheet_jobs.report_sample_by_continent(spark, data_dir, 0.1, 4).collect()}
    assert first == again and first != other
    star = star_jobs.load_star(spark, data_dir)
    reports = sheet_jobs.report_latest_copies(spark, data_dir).select("country", "report_date")
    population = reports.join(star.dim_country.select("country", "continent"), "country")
    strata = defaultdict(set)
    for r in population.collect():
        strata[r["continent"]].add((r["continent"], r["country"], r["report_date"]))
    sample_rows = list(sheet_jobs.report_sample_by_continent(spark, data_dir, 0.1, 3).collect())
    assert len(sample_rows) == len(first)  # no report twice
    for continent, members in strata.items():
        taken = [t for t in first if t[0] == continent]
        assert set(taken) <= members
        n, f = len(members), 0.1
        assert abs(len(taken) - n * f) <= 3 * math.sqrt(n * f * (1 - f)) + 1
