"""The star jobs against their reference SQL, run by DuckDB over the same tables."""

import os

import pytest

from sheetstar.plans import star_jobs, star_sql
from tests.compare import assert_same_rows

NAMES = [
    "avg_score_by_country", "top_countries_by_max", "avg_score_for_type",
    "avg_score_by_continent", "avg_score_by_metric", "rating_distribution_by_metric",
    "country_type_scores", "continent_country_rank", "top_countries_per_continent",
    "score_rollup_continent_type", "country_latest_report", "score_change_between_reports",
    "running_average_by_country", "yearly_average_by_type", "reports_per_year",
    "compliance_share_by_country", "tc_eff_correlation", "eff_from_tc_regression",
]


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.001")
    job = getattr(star_jobs, name)
    sql = getattr(star_sql, name.upper() + "_SQL")
    assert assert_same_rows(job(spark, data_dir), sql, data_dir) > 0


def test_view_rows(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    assert assert_same_rows(
        star_jobs.dashboard_view_rows(spark, data_dir), star_sql.DASHBOARD_VIEW_ROWS_SQL, data_dir
    ) > 0
