"""Physical-plan checks: pushdown, broadcasts, no single-task exchange, no Python."""

import os

from sheetstar.plans import question_jobs, sheet_jobs, star_jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    plan = plan_text(star_jobs.avg_score_by_country(spark, data_dir))
    assert "IsNotNull(jurisdiction)" in plan  # the key filter reaches the Parquet scan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "SinglePartition" not in plan
    assert "Expand" in plan  # one unpivot over one scan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "partial_avg" in plan  # map-side partial aggregation before the shuffle


def test_sheet_reports_stay_in_the_jvm(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for job in (sheet_jobs.sheet_row_quarantine, sheet_jobs.report_revisions,
                sheet_jobs.date_format_profile, question_jobs.question_extract):
        plan = plan_text(job(spark, data_dir))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_narrow_scan_for_country_dimension(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    star = star_jobs.load_star(spark, data_dir)
    plan = plan_text(star.enriched)
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line and "jurisdiction" in line)
    assert "r1" not in scan.split("ReadSchema")[-1]  # metric columns are pruned from this scan
