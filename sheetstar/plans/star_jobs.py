"""Ratings jobs over stored tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``rating_rows.parquet`` (decoded sheet rows) and
``continent_lookup.parquet``. Results are lazy; only the small country
dimension is materialised while planning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetstar.operators import analytics
from sheetstar.operators.star import Star, build_star
from sheetstar.session import read_spread, read_table, shared_dir


def load_star(spark: SparkSession, data_dir: str) -> Star:
    """The star over the stored sheet rows and continent lookup."""
    shared_dir(spark)  # checkpoints of the country dimension go to the shared folder
    sheet = read_spread(spark, data_dir, "rating_rows", "row_id")
    lookup = read_table(spark, data_dir, "continent_lookup")
    return build_star(sheet, lookup)


def dashboard_view_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the dashboard view of a full refresh."""
    return load_star(spark, data_dir).view


def avg_score_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.avg_score_by_country(load_star(spark, data_dir).ratings)


def top_countries_by_max(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return analytics.top_countries(load_star(spark, data_dir).ratings, k=k, agg="max")


def avg_score_for_type(spark: SparkSession, data_dir: str, type_: str = "TC") -> DataFrame:
    return analytics.avg_score_for_type(load_star(spark, data_dir).ratings, type_)


def avg_score_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.avg_score_by_continent(load_star(spark, data_dir).ratings)


def avg_score_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.avg_score_by_metric(load_star(spark, data_dir).ratings)


def rating_distribution_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.rating_distribution_by_metric(load_star(spark, data_dir).ratings)


def country_type_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.country_type_scores(load_star(spark, data_dir).ratings)


def continent_country_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.continent_country_rank(load_star(spark, data_dir).ratings)


def top_countries_per_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_countries_per_continent(load_star(spark, data_dir).ratings)


def score_rollup_continent_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.score_rollup_continent_type(load_star(spark, data_dir).ratings)


def country_latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.country_latest_report(load_star(spark, data_dir).ratings)


def score_change_between_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = load_star(spark, data_dir).totals_by_metric("country", "report_date")
    return analytics.score_change_between_reports(totals)


def running_average_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.running_average_by_country(load_star(spark, data_dir).ratings)


def yearly_average_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.yearly_average_by_type(load_star(spark, data_dir).ratings)


def reports_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.reports_per_year(load_star(spark, data_dir).ratings)


def compliance_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.compliance_share_by_country(load_star(spark, data_dir).ratings)


def weakest_metrics_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weakest_metrics_per_country(load_star(spark, data_dir).ratings_with(("metric_order",)))


def tc_eff_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = analytics.country_type_scores(load_star(spark, data_dir).ratings)
    return analytics.tc_eff_correlation(scores)


def eff_from_tc_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = analytics.country_type_scores(load_star(spark, data_dir).ratings)
    return analytics.eff_from_tc_regression(scores)


def approx_score_quantiles_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_score_quantiles_by_metric(load_star(spark, data_dir).ratings)


def approx_countries_per_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_countries_per_metric(load_star(spark, data_dir).ratings)


def country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_star(spark, data_dir).dim_country


def metric_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_star(spark, data_dir).dim_metric


def fact_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_star(spark, data_dir).fact
