"""Sheet, lookup and question jobs against their reference SQL (DuckDB)."""

import os

import pytest

from sheetstar.plans import question_jobs, sheet_jobs, sheet_sql
from tests.compare import assert_same_rows

JOBS = {
    "report_dates_parse": sheet_jobs.report_dates_parse,
    "sheet_row_quarantine": sheet_jobs.sheet_row_quarantine,
    "date_format_profile": sheet_jobs.date_format_profile,
    "country_name_variants": sheet_jobs.country_name_variants,
    "lookup_duplicate_keys": sheet_jobs.lookup_duplicate_keys,
    "unmatched_countries": sheet_jobs.unmatched_countries,
    "unused_lookup_entries": sheet_jobs.unused_lookup_entries,
    "country_continent_enrich": sheet_jobs.country_continent_enrich,
    "report_latest_copies": sheet_jobs.report_latest_copies,
    "late_file_arrivals": sheet_jobs.late_file_arrivals,
    "unmapped_rating_values": sheet_jobs.unmapped_rating_values,
    "metric_coverage": sheet_jobs.metric_coverage,
    "ratings_long": sheet_jobs.ratings_long,
    "report_revisions": sheet_jobs.report_revisions,
    "question_extract": question_jobs.question_extract,
    "rate_limit_minutes": question_jobs.rate_limit_minutes,
    "request_reply_reconcile": question_jobs.request_reply_reconcile,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, data_root, name):
    data_dir = os.path.join(data_root, "sf0.001")
    sql = getattr(sheet_sql, name.upper() + "_SQL")
    assert_same_rows(JOBS[name](spark, data_dir), sql, data_dir)
