"""Sheet and lookup jobs: quality reports, report history and the star's parts.

Each job takes (spark, data_dir) with ``rating_rows.parquet`` and
``continent_lookup.parquet`` under ``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetstar.operators import profiling
from sheetstar.operators.cleaning import quarantine
from sheetstar.operators.headers import header_roles, sheet_layout
from sheetstar.operators.scoring import ratings_long as long_ratings
from sheetstar.operators.scoring import score_wide
from sheetstar.operators.star import duplicate_lookup_keys, small_side
from sheetstar.plans.star_jobs import load_star
from sheetstar.session import read_spread, read_table


def _sheet(spark: SparkSession, data_dir: str):
    sheet = read_spread(spark, data_dir, "rating_rows", "row_id")
    return sheet, sheet_layout(sheet)


def sheet_headers_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    sheet = read_table(spark, data_dir, "rating_rows")
    lookup = read_table(spark, data_dir, "continent_lookup")
    return header_roles(spark, sheet, lookup)


def report_dates_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    sheet, layout = _sheet(spark, data_dir)
    return profiling.report_dates(sheet, layout)


def sheet_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    sheet, layout = _sheet(spark, data_dir)
    return quarantine(sheet, layout)


def country_continent_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_star(spark, data_dir).enriched


def ratings_long(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    return long_ratings(star.sheet, star.layout)


def ratings_scored_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sheet's clean rows with one score per metric column; 0 marks an unrated cell."""
    star = load_star(spark, data_dir)
    metrics = [m.column for m in star.layout.metrics]
    return score_wide(star.clean, star.layout).select("row_id", "country", "report_date", *metrics)


def metric_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    sheet, layout = _sheet(spark, data_dir)
    return profiling.metric_coverage(sheet, layout)


def lookup_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_lookup_keys(load_star(spark, data_dir).lookup_keyed)


def unmatched_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.unmatched_countries(load_star(spark, data_dir))


def unused_lookup_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.unused_lookup_entries(load_star(spark, data_dir))


def country_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    sheet, layout = _sheet(spark, data_dir)
    return profiling.country_name_variants(sheet, layout)


def report_latest_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.report_latest_copies(load_star(spark, data_dir).clean)


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    return profiling.report_revisions(star.clean, star.layout)


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    sheet, layout = _sheet(spark, data_dir)
    return profiling.date_format_profile(sheet, layout)


def unmapped_rating_values(spark: SparkSession, data_dir: str) -> DataFrame:
    sheet, layout = _sheet(spark, data_dir)
    return profiling.unmapped_rating_values(sheet, layout)


def country_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current score of every country on every metric, whichever report gave it."""
    star = load_star(spark, data_dir)
    return profiling.current_ratings(star.clean, star.layout)


def report_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all report copies in date order, each with the one that it replaced."""
    star = load_star(spark, data_dir)
    return profiling.score_history(star.clean, star.layout)


def deficiency_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each country was rated deficient on each metric, and how long the repair took."""
    star = load_star(spark, data_dir)
    return profiling.deficiency_periods(star.clean, star.layout)


def unmatched_country_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each country without a continent, the lookup entry that may be meant."""
    return profiling.unmatched_suggestions(load_star(spark, data_dir))


def late_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    sheet, _ = _sheet(spark, data_dir)
    return profiling.late_file_arrivals(sheet)


def snapshot_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    sheet, layout = _sheet(spark, data_dir)
    return profiling.snapshot_row_counts(sheet, layout)


def dashboard_as_of_days(spark: SparkSession, data_dir: str) -> DataFrame:
    star = load_star(spark, data_dir)
    return profiling.dashboard_as_of_days(star, star.sheet)


def report_sample_by_continent(spark: SparkSession, data_dir: str,
                               fraction: float = 0.1, seed: int = 17) -> DataFrame:
    return profiling.report_sample_by_continent(load_star(spark, data_dir), fraction, seed)


def latest_copy_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sheet rows chosen as the latest copy of their report."""
    star = load_star(spark, data_dir)
    chosen = profiling.report_latest_copies(star.clean).select("row_id").checkpoint()  # read by every step of a load
    return star.sheet.join(small_side(chosen, star.max_broadcast_rows), "row_id", "left_semi")
