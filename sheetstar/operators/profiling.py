"""Data-quality and history reports over the raw sheet rows and the lookup.

These reports show what the cleaning drops or cannot read (quarantined
rows, date formats, unmapped ratings, unmatched countries), how snapshot
files repeat and revise reports, and what the dashboard showed on each
snapshot day. All of them are aggregations or joins against small sides,
so a country or file holding a third of the rows never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetstar.functions.dates import with_report_date, with_report_date_format
from sheetstar.functions.text import normalize_key
from sheetstar.operators.cleaning import any_cell_filled, clean_sheet
from sheetstar.operators.headers import SheetLayout, lookup_layout, sheet_layout
from sheetstar.operators.names import nearest_names
from sheetstar.operators.ranking import free_name
from sheetstar.operators.scoring import row_scores, score_wide, scored_cells
from sheetstar.operators.sequence import numbered, previous_row
from sheetstar.operators.star import Star, small_side

_SNAPSHOT_DAY = r"dt=(\d{4}-\d{2}-\d{2})"


def snapshot_day(source_file: Column) -> Column:
    """The date after ``dt=`` in a landing path, or null."""
    return F.try_to_date(F.regexp_extract(source_file, _SNAPSHOT_DAY, 1), "yyyy-MM-dd")


def report_dates(sheet: DataFrame, layout: SheetLayout) -> DataFrame:
    """row_id, raw report-date cell and its parsed timestamp, for every row."""
    layout.require_star_inputs()
    rows = sheet.select("row_id", F.col(f"`{layout.date}`").alias("raw"))
    return with_report_date(rows, "raw", "report_date")


def date_format_profile(sheet: DataFrame, layout: SheetLayout) -> DataFrame:
    """format (as written in the format list, 'null' or 'unparsed'), n_rows."""
    layout.require_star_inputs()
    cells = with_report_date_format(sheet.select(F.col(f"`{layout.date}`").alias("raw")), "raw")
    return cells.groupBy("format").agg(F.count(F.lit(1)).alias("n_rows"))


def unmapped_rating_values(sheet: DataFrame, layout: SheetLayout) -> DataFrame:
    """type, raw_value, n_cells: non-null cells of cleaned rows that score 0."""
    cells = scored_cells(clean_sheet(sheet, layout), layout, [])
    return (
        cells.filter(F.col("raw").isNotNull() & (F.col("score_numeric") == 0))
        .groupBy("type", F.col("raw").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("n_cells"))
    )


def metric_coverage(sheet: DataFrame, layout: SheetLayout) -> DataFrame:
    """Per metric: rows rating it, rows leaving it unrated, countries rating it.

    Cells are first reduced to one row per (metric, country), so the
    distinct count runs over a table no larger than metrics x countries.
    """
    cells = scored_cells(clean_sheet(sheet, layout), layout, ["country"])
    rated = F.col("score_numeric") > 0
    per_country = cells.groupBy("metric_code", "type", "metric_order", "country").agg(
        F.count_if(rated).alias("_rated"), F.count_if(~rated).alias("_unrated")
    )
    return per_country.groupBy("metric_code", "type").agg(
        F.sum("_rated").cast("long").alias("n_rated"),
        F.sum("_unrated").cast("long").alias("n_unrated"),
        F.count_if(F.col("_rated") > 0).alias("n_countries_rated"),
    )


def country_name_variants(sheet: DataFrame, layout: SheetLayout) -> DataFrame:
    """country, raw_name, n_rows over every row with a first column."""
    key = F.col(f"`{layout.key}`")
    counts = sheet.filter(key.isNotNull()).groupBy(key.alias("raw_name")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return counts.select(normalize_key(F.col("raw_name")).alias("country"), "raw_name", "n_rows")


def unmatched_countries(star: Star) -> DataFrame:
    """Cleaned countries with no lookup entry: country, n_rows, first_row."""
    keys = star.lookup_keyed.select(F.col("lookup_key").alias("country")).distinct()
    rows = star.clean.select("row_id", "country")
    return (
        rows.join(small_side(keys, star.max_broadcast_rows), "country", "left_anti")
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("row_id").alias("first_row"))
    )


def unused_lookup_entries(star: Star) -> DataFrame:
    """Lookup rows whose normalised key no cleaned country uses: key, continent.

    The matched keys are found by joining the sheet's countries against the
    (small) lookup, so the anti-join at the end only involves lookup-sized
    tables. Rows with a null key never match and always appear.
    """
    columns = lookup_layout(star.lookup)
    lookup = star.lookup.select(
        normalize_key(F.col(f"`{columns.key}`")).alias("key"),
        F.col(f"`{columns.continent}`").cast("string").alias("continent"),
    )
    keys = lookup.select(F.col("key").alias("country")).filter(F.col("country").isNotNull()).distinct()
    used = (
        star.clean.select("country")
        .join(small_side(keys, star.max_broadcast_rows), "country", "left_semi")
        .distinct()
    )
    return lookup.join(used, lookup["key"] == used["country"], "left_anti")


def report_latest_copies(clean: DataFrame) -> DataFrame:
    """One row per report (country, report_date): the copy from the latest file.

    Ties on file_time go to the greatest row_id; n_copies counts the cleaned
    rows of the report. A plain aggregation, so hot countries merge map-side.
    """
    return clean.groupBy("country", "report_date").agg(
        F.max(F.struct("file_time", "row_id", "source_file")).alias("_latest"),
        F.count(F.lit(1)).alias("n_copies"),
    ).select(
        "country", "report_date",
        F.col("_latest.row_id").alias("row_id"),
        F.col("_latest.source_file").alias("source_file"),
        "n_copies",
    )


def report_revisions(clean: DataFrame, layout: SheetLayout) -> DataFrame:
    """Report metrics whose copies disagree: n_distinct_scores and latest_score.

    Whole sheet rows are merged per report before they are taken apart into
    metrics. Scores take the five values 0 to 4, so the set of scores seen of
    a metric is a five-bit mask, whose bit count is their exact number.
    """
    def seen(place: int) -> Column:
        return F.bit_or(F.call_function("shiftleft", F.lit(1), F.get("scores", F.lit(place)).cast("int")))

    metrics = layout.ordered_metrics
    scored = clean.select("country", "report_date", "file_time", "row_id",
                          row_scores(layout).alias("scores"))
    reports = scored.groupBy("country", "report_date").agg(
        F.array(*[seen(i) for i in range(len(metrics))]).alias("seen"),
        F.max_by("scores", F.struct("file_time", "row_id")).alias("latest"),
    )
    per_metric = F.array(*[F.struct(
        F.lit(m.code).alias("metric_code"),
        F.bit_count(F.get("seen", F.lit(i))).cast("long").alias("n_distinct_scores"),
        F.get("latest", F.lit(i)).alias("latest_score"),
    ) for i, m in enumerate(metrics)])
    return reports.select("country", "report_date", F.inline(per_metric)).filter(F.col("n_distinct_scores") >= 2)


def current_ratings(clean: DataFrame, layout: SheetLayout) -> DataFrame:
    """One row per country: latest_report_date, n_rated and the current score of every metric.

    A metric's current score is that of its latest rated cell by report date,
    then file time, then row_id. Each metric is settled on its own, all in one
    aggregation, so a report that rates few metrics hides no older rating.
    """
    metrics = [m.column for m in layout.metrics]
    scored = score_wide(clean, layout)
    when = F.struct("report_date", "file_time", "row_id")
    latest = [F.max_by(F.col(f"`{c}`"), F.when(F.col(f"`{c}`") > 0, when)).alias(c) for c in metrics]
    rows = scored.groupBy("country").agg(F.max("report_date").alias("latest_report_date"), *latest)
    rated = F.array_compact(F.array(*[F.col(f"`{c}`") for c in metrics]))
    return rows.select("country", "latest_report_date", F.size(rated).cast("long").alias("n_rated"),
                       *[F.col(f"`{c}`") for c in metrics])


def score_history(clean: DataFrame, layout: SheetLayout) -> DataFrame:
    """Every score of every sheet row in its place in the history of its country and metric.

    ``position`` counts the rows of a country and metric by report date, file
    time and row_id. ``previous_score`` is that of the copy before of the same
    report. All metrics of a row share both orders, so whole rows are numbered
    and compared before they are taken apart into metrics.
    """
    day = free_name(clean, "_day")
    rows = clean.select("country", "report_date", "source_file", "file_time", "row_id",
                        F.to_date("file_time").alias(day), row_scores(layout).alias("scores"))
    placed = numbered(rows, ["country"], ["report_date", day], ["file_time", "row_id"], "position")
    followed = previous_row(placed, ["country", "report_date"], ["file_time", "row_id"], ["scores"], F.col(day))
    per_metric = F.array(*[F.struct(
        F.lit(m.code).alias("metric_code"),
        F.get("scores", F.lit(i)).alias("score_numeric"),
        F.get("prev_scores", F.lit(i)).alias("previous_score"),
    ) for i, m in enumerate(layout.ordered_metrics)])
    return followed.select(
        "country", "position", "report_date", "source_file",
        F.col("file_time").cast("timestamp_ntz").alias("file_time"), "row_id", F.inline(per_metric),
    ).select("country", "metric_code", "position", "report_date", "score_numeric", "previous_score",
             "source_file", "file_time", "row_id")


def deficiency_periods(clean: DataFrame, layout: SheetLayout) -> DataFrame:
    """Per country and metric, the runs of reports that rated it deficient (score 1 or 2).

    Each report counts in its latest copy; reports that leave the metric
    unrated neither break nor extend a run. A run ends with the next report
    that rates the metric 3 or 4; end_date and days are null while there is none.
    Copies merge map-side, so a window holds one row per report of a country.
    """
    scored = clean.select("country", "report_date", "file_time", "row_id",
                          row_scores(layout).alias("scores"))
    reports = scored.groupBy("country", "report_date").agg(
        F.max_by("scores", F.struct("file_time", "row_id")).alias("latest"))
    per_metric = F.array(*[F.struct(
        F.lit(m.code).alias("metric_code"), F.get("latest", F.lit(i)).alias("score"),
    ) for i, m in enumerate(layout.ordered_metrics)])
    rated = reports.select("country", "report_date", F.inline(per_metric)).filter(F.col("score") > 0)

    history = Window.partitionBy("country", "metric_code").orderBy("report_date")
    # Repairs so far tell the runs apart: reports of one run have the same number of them before.
    repaired = F.col("score") > 2
    runs = rated.select("country", "metric_code", "report_date", "score",
                        F.count_if(repaired).over(history).alias("run"),
                        F.lead("report_date").over(history).alias("next_date")).filter(~repaired)
    periods = runs.groupBy("country", "metric_code", "run").agg(
        F.min("report_date").alias("start_date"),
        F.max_by("next_date", "report_date").alias("end_date"),
        F.count(F.lit(1)).alias("n_reports"),
        F.min("score").alias("worst_score"))
    days = F.date_diff(F.to_date("end_date"), F.to_date("start_date")).cast("long")
    return periods.select("country", "metric_code", "start_date", "end_date", "n_reports", "worst_score",
                          days.alias("days"))


def unmatched_suggestions(star: Star) -> DataFrame:
    """Countries without a lookup entry, each with the lookup key nearest in spelling.

    country, n_rows, suggestion and distance in single-character edits.
    """
    countries = unmatched_countries(star).select("country", "n_rows").checkpoint()
    names = star.lookup_keyed.select(F.col("lookup_key").alias("name"))
    nearest = nearest_names(countries.select(F.col("country").alias("text")), names)
    return countries.join(nearest, countries["country"] == nearest["text"]).select(
        "country", "n_rows", "suggestion", "distance")


def late_file_arrivals(sheet: DataFrame) -> DataFrame:
    """Per workbook: snapshot_day, file_time, lag_hours after that midnight, n_rows."""
    per_file = sheet.groupBy("source_file").agg(
        F.min("file_time").alias("file_time"), F.count(F.lit(1)).alias("n_rows")
    )
    day = snapshot_day(F.col("source_file"))
    file_time = F.col("file_time").cast("timestamp_ntz")
    lag_micros = F.timestamp_diff("MICROSECOND", day.cast("timestamp_ntz"), file_time)
    return per_file.select(
        "source_file",
        day.alias("snapshot_day"),
        F.col("file_time").cast("timestamp_ntz").alias("file_time"),
        (lag_micros / 3.6e9).alias("lag_hours"),
        "n_rows",
    )


def snapshot_row_counts(sheet: DataFrame, layout: SheetLayout) -> DataFrame:
    """Per snapshot day: files, rows, blank rows and distinct cleaned reports."""
    day = snapshot_day(F.col("source_file")).alias("snapshot_day")
    counts = sheet.groupBy(day).agg(
        F.count_distinct("source_file").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(~any_cell_filled(layout)).alias("n_blank"),
    )
    reports = (
        clean_sheet(sheet, layout)
        .select(snapshot_day(F.col("source_file")).alias("snapshot_day"), "country", "report_date")
        .distinct()
        .groupBy("snapshot_day")
        .agg(F.count(F.lit(1)).alias("n_reports"))
    )
    return counts.join(reports, "snapshot_day", "left").select(
        "snapshot_day", "n_files", "n_rows", "n_blank",
        F.coalesce(F.col("n_reports"), F.lit(0)).alias("n_reports"),
    )


def dashboard_as_of_days(star: Star, sheet: DataFrame) -> DataFrame:
    """score_moyen per country as the dashboard showed it after each snapshot day.

    Day D sees the files landed before D + 1. Every view row depends only on
    its own sheet row, so the view of those files is the subset of the full
    view whose file_time is before D + 1. Each view row is assigned the
    first snapshot day that sees it, sums are kept per (country, day), a
    running sum over days gives the cumulative average, and each result is
    repeated for the days up to the country's next change.
    """
    days = sorted(
        r["d"] for r in
        sheet.select(snapshot_day(F.col("source_file")).alias("d")).distinct()
        .filter(F.col("d").isNotNull()).collect()
    )
    if not days:
        return star.sheet.sparkSession.createDataFrame(
            [], "snapshot_day date, country string, score_moyen double"
        )
    day_array = F.array(*[F.lit(d) for d in days])
    n_days = len(days)
    landed = F.to_date(F.col("file_time"))
    # Index (from 1) of the first snapshot day that sees the row, computed
    # once per sheet row before the cells are unpivoted.
    first_day = F.size(F.filter(day_array, lambda d: d < landed)) + 1
    sheet_with_day = star.sheet.withColumn("_day_idx", first_day)
    dated = Star(sheet_with_day, star.lookup, sheet_layout(sheet_with_day), star.max_broadcast_rows)
    view = dated.ratings_with(("_day_idx",))
    sums = (
        view.filter(F.col("_day_idx") <= n_days)
        .groupBy("country", F.col("_day_idx").alias("day_idx"))
        .agg(F.sum("score_numeric").alias("_s"), F.count(F.lit(1)).alias("_n"))
    )
    per_country = Window.partitionBy("country").orderBy("day_idx")
    running = sums.select(
        "country",
        "day_idx",
        (F.sum("_s").over(per_country) / F.sum("_n").over(per_country)).alias("score_moyen"),
        F.coalesce(F.lead("day_idx").over(per_country) - 1, F.lit(n_days)).alias("_until"),
    )
    spread = running.withColumn("_idx", F.explode(F.sequence("day_idx", "_until")))
    return spread.select(
        F.element_at(day_array, F.col("_idx")).alias("snapshot_day"), "country", "score_moyen"
    )


def report_sample_by_continent(star: Star, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample of reports within each continent stratum.

    Each (continent, report) pair is kept when a 53-bit hash of the seed and
    the pair falls below ``fraction``: the same seed gives the same rows on
    any partitioning, and sample sizes follow the binomial law per stratum.
    """
    reports = report_latest_copies(star.clean).select("country", "report_date")
    pairs = star.dim_country.select("country", "continent")
    strata = reports.join(small_side(pairs, star.max_broadcast_rows), "country")
    bits = (1 << 53) - 1
    uniform = (
        F.xxhash64(F.lit(seed), F.col("continent"), F.col("country"), F.col("report_date"))
        .bitwiseAND(F.lit(bits)).cast("double") / float(1 << 53)
    )
    return strata.filter(uniform < fraction).select("continent", "country", "report_date")
