"""Aggregates over the dashboard view.

Every function takes view rows (``country_id, country, continent,
report_date, metric_code, type, score_numeric``; duplicates count as often
as they appear) and returns a lazily planned DataFrame. Aggregations run
partially on the map side, so a country holding a third of the rows costs
one partial aggregate per task, not one hot reducer. Windows only ever run
over data already aggregated to one row per country, metric or date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def _score() -> Column:
    return F.col("score_numeric")


def _share(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator > 0, numerator / denominator)


def avg_score_by_country(view: DataFrame) -> DataFrame:
    """country, score_moyen: the mean score per country, both families pooled."""
    return view.groupBy("country").agg(F.avg(_score()).alias("score_moyen"))


def top_countries(view: DataFrame, k: int = 5, agg: str = "max") -> DataFrame:
    """The k countries with the highest per-country maximum (or mean) score.

    Ties are broken by country name in binary order; position runs from 1.
    """
    measure = {"max": F.max(_score()), "avg": F.avg(_score())}[agg]
    name = {"max": "max_score", "avg": "avg_score"}[agg]
    order = [F.col(name).desc(), F.col("country").asc()]
    best = view.groupBy("country").agg(measure.alias(name)).orderBy(*order).limit(k)
    # The window only sees the k rows kept by the top-k.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "country", name
    )


def avg_score_for_type(view: DataFrame, type_: str = "TC") -> DataFrame:
    """One row: type, avg_score and n_facts over the view rows of one family."""
    rows = view.filter(F.col("type") == F.lit(type_))
    return rows.agg(
        F.avg(_score()).alias("avg_score"), F.count(F.lit(1)).alias("n_facts")
    ).select(F.lit(type_).alias("type"), "avg_score", "n_facts")


def avg_score_by_continent(view: DataFrame) -> DataFrame:
    """continent (null is one group), avg_score, n_facts, n_countries."""
    return view.groupBy("continent").agg(
        F.avg(_score()).alias("avg_score"),
        F.count(F.lit(1)).alias("n_facts"),
        F.count_distinct("country").alias("n_countries"),
    )


def avg_score_by_metric(view: DataFrame) -> DataFrame:
    """metric_code, type, avg_score, n_facts, n_countries."""
    return view.groupBy("metric_code", "type").agg(
        F.avg(_score()).alias("avg_score"),
        F.count(F.lit(1)).alias("n_facts"),
        F.count_distinct("country").alias("n_countries"),
    )


def rating_distribution_by_metric(view: DataFrame) -> DataFrame:
    """metric_code, type, score_numeric, n and share of that metric's rows."""
    counts = view.groupBy("metric_code", "type", "score_numeric").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_metric = Window.partitionBy("metric_code")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(per_metric))


def country_type_scores(view: DataFrame) -> DataFrame:
    """country, tc_avg, eff_avg (null without rows of that family), n_report_dates."""
    return view.groupBy("country").agg(
        F.avg(F.when(F.col("type") == "TC", _score())).alias("tc_avg"),
        F.avg(F.when(F.col("type") == "EFF", _score())).alias("eff_avg"),
        F.count_distinct("report_date").alias("n_report_dates"),
    )


def _continent_country_avg(view: DataFrame) -> DataFrame:
    return view.groupBy("continent", "country").agg(F.avg(_score()).alias("avg_score"))


def continent_country_rank(view: DataFrame) -> DataFrame:
    """continent, country, avg_score, rank (1 + countries of the continent scoring higher)."""
    window = Window.partitionBy("continent").orderBy(F.col("avg_score").desc())
    return _continent_country_avg(view).withColumn("rank", F.rank().over(window).cast("int"))


def top_countries_per_continent(view: DataFrame, k: int = 3) -> DataFrame:
    """The k best countries of each continent: continent, position, country, avg_score."""
    window = Window.partitionBy("continent").orderBy(
        F.col("avg_score").desc(), F.col("country").asc()
    )
    ranked = _continent_country_avg(view).withColumn("position", F.row_number().over(window))
    return ranked.filter(F.col("position") <= k).select(
        "continent", F.col("position").cast("int"), "country", "avg_score"
    )


def score_rollup_continent_type(view: DataFrame) -> DataFrame:
    """Averages for the grouping sets (continent, type), (continent), (type) and ().

    ``level`` names the set; rolled-up columns are null.
    """
    cube = view.cube("continent", "type").agg(
        F.avg(_score()).alias("avg_score"),
        F.count(F.lit(1)).alias("n_facts"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "continent,type")
        .when(F.col("_gid") == 1, "continent")
        .when(F.col("_gid") == 2, "type")
        .otherwise("all")
    )
    return cube.select(level.alias("level"), "continent", "type", "avg_score", "n_facts")


def _per_country_date(view: DataFrame) -> DataFrame:
    return view.groupBy("country", "report_date").agg(
        F.sum(_score()).alias("_sum"), F.count(F.lit(1)).alias("_n")
    )


def country_latest_report(view: DataFrame) -> DataFrame:
    """country, latest_report_date, avg_score and n_facts on that date."""
    latest = _per_country_date(view).groupBy("country").agg(
        F.max(F.struct("report_date", "_sum", "_n")).alias("_last")
    )
    return latest.select(
        "country",
        F.col("_last.report_date").alias("latest_report_date"),
        (F.col("_last._sum") / F.col("_last._n")).alias("avg_score"),
        F.col("_last._n").alias("n_facts"),
    )


def score_change_between_reports(ratings: DataFrame) -> DataFrame:
    """Per country, metric and report date: score, previous date and score, change.

    ``ratings`` are view rows, or ratings added up already (``score_sum`` and
    ``n_facts`` in place of ``score_numeric``).
    """
    added_up = "score_sum" in ratings.columns
    mean = F.sum("score_sum") / F.sum("n_facts") if added_up else F.avg(_score())
    scores = ratings.groupBy("country", "metric_code", "report_date").agg(mean.alias("score"))
    window = Window.partitionBy("country", "metric_code").orderBy("report_date")
    return (
        scores.withColumns({
            "previous_date": F.lag("report_date").over(window),
            "previous_score": F.lag("score").over(window),
        })
        .withColumn("change", F.col("score") - F.col("previous_score"))
    )


def running_average_by_country(view: DataFrame) -> DataFrame:
    """country, report_date, n_facts_to_date, running_avg (dates enter whole)."""
    window = (
        Window.partitionBy("country").orderBy("report_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    daily = _per_country_date(view)
    return daily.select(
        "country",
        "report_date",
        F.sum("_n").over(window).alias("n_facts_to_date"),
        (F.sum("_sum").over(window) / F.sum("_n").over(window)).alias("running_avg"),
    )


def yearly_average_by_type(view: DataFrame) -> DataFrame:
    """year, type, avg_score, n_facts, n_countries."""
    return view.groupBy(F.year("report_date").alias("year"), "type").agg(
        F.avg(_score()).alias("avg_score"),
        F.count(F.lit(1)).alias("n_facts"),
        F.count_distinct("country").alias("n_countries"),
    )


def reports_per_year(view: DataFrame) -> DataFrame:
    """year, n_reports (distinct country and report date), n_countries."""
    reports = view.select("country", "report_date").distinct()
    return reports.groupBy(F.year("report_date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_distinct("country").alias("n_countries"),
    )


def compliance_share_by_country(view: DataFrame) -> DataFrame:
    """Per country: TC and EFF row counts and the share scoring 3 or more."""
    is_tc = F.col("type") == "TC"
    is_eff = F.col("type") == "EFF"
    high = _score() >= 3
    counts = view.groupBy("country").agg(
        F.count_if(is_tc).alias("tc_facts"),
        F.count_if(is_tc & high).alias("_tc_high"),
        F.count_if(is_eff).alias("eff_facts"),
        F.count_if(is_eff & high).alias("_eff_high"),
    )
    return counts.select(
        "country",
        "tc_facts",
        _share(F.col("_tc_high"), F.col("tc_facts")).alias("tc_share"),
        "eff_facts",
        _share(F.col("_eff_high"), F.col("eff_facts")).alias("eff_share"),
    )


def weakest_metrics_per_country(view_with_order: DataFrame, k: int = 3) -> DataFrame:
    """The k lowest-scoring metrics per country, ties by metric id.

    Needs the view with ``metric_order``, the rank that is also the metric id.
    """
    scores = view_with_order.groupBy("country", "metric_code", "metric_order").agg(
        F.avg(_score()).alias("avg_score")
    )
    window = Window.partitionBy("country").orderBy(
        F.col("avg_score").asc(), F.col("metric_order").asc()
    )
    return (
        scores.withColumn("position", F.row_number().over(window))
        .filter(F.col("position") <= k)
        .select("country", F.col("position").cast("int"), "metric_code", "avg_score")
    )


def _paired(country_scores: DataFrame) -> DataFrame:
    return country_scores.filter(F.col("tc_avg").isNotNull() & F.col("eff_avg").isNotNull())


def tc_eff_correlation(country_scores: DataFrame) -> DataFrame:
    """n_countries and the Pearson correlation of tc_avg and eff_avg across countries.

    Null when fewer than two countries or either side has zero variance.
    """
    stats = _paired(country_scores).agg(
        F.count(F.lit(1)).alias("n_countries"),
        F.corr("tc_avg", "eff_avg").alias("_corr"),
        F.var_pop("tc_avg").alias("_vx"),
        F.var_pop("eff_avg").alias("_vy"),
    )
    defined = (F.col("n_countries") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select("n_countries", F.when(defined, F.col("_corr")).alias("correlation"))


def eff_from_tc_regression(country_scores: DataFrame) -> DataFrame:
    """Least-squares line eff_avg = intercept + slope * tc_avg, with its r2."""
    stats = _paired(country_scores).agg(
        F.count(F.lit(1)).alias("n_countries"),
        F.regr_intercept("eff_avg", "tc_avg").alias("_intercept"),
        F.regr_slope("eff_avg", "tc_avg").alias("_slope"),
        F.regr_r2("eff_avg", "tc_avg").alias("_r2"),
        F.var_pop("tc_avg").alias("_vx"),
    )
    defined = (F.col("n_countries") >= 2) & (F.col("_vx") > 0)
    return stats.select(
        "n_countries",
        F.when(defined, F.col("_intercept")).alias("intercept"),
        F.when(defined, F.col("_slope")).alias("slope"),
        F.when(defined, F.col("_r2")).alias("r2"),
    )


def approx_score_quantiles_by_metric(view: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """metric_code, n_facts and approximate quartiles q25, q50, q75 of the score.

    ``percentile_approx`` returns an observed value whose rank error is at
    most n / accuracy, and merges its sketches map-side.
    """
    q = F.percentile_approx(_score(), [0.25, 0.5, 0.75], accuracy)
    return view.groupBy("metric_code").agg(
        F.count(F.lit(1)).alias("n_facts"), q.alias("_q")
    ).select(
        "metric_code", "n_facts",
        F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"),
    )


def approx_countries_per_metric(view: DataFrame) -> DataFrame:
    """metric_code, n_facts and the number of distinct countries rated on it.

    Counted exactly: (metric, country) pairs number at most metrics x
    countries and collapse map-side, whereas HyperLogLog estimates miss a 5%
    bound when a metric has only a few countries.
    """
    return view.groupBy("metric_code").agg(
        F.count(F.lit(1)).alias("n_facts"),
        F.count_distinct("country").alias("n_countries"),
    )
