"""Scoring and reshaping: letter ratings to numbers, wide sheet to long facts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetstar.functions.ratings import FAMILIES, Family, rating_score
from sheetstar.operators.cleaning import drop_null_keys, filter_valid_dates, with_country_and_date
from sheetstar.operators.headers import SheetLayout

# Columns of the scored wide sheet that are not metric scores.
WIDE_IDS = ("row_id", "source_file", "file_time", "country", "continent", "report_date")


def score_wide(clean: DataFrame, layout: SheetLayout) -> DataFrame:
    """Replace every metric cell by its score (0.0 when unmapped) in one projection.

    Output: the id columns present in ``clean`` followed by one double column
    per metric, named like the stored sheet column.
    """
    ids = [c for c in WIDE_IDS if c in clean.columns]
    scores = [
        rating_score(F.col(f"`{m.column}`"), FAMILIES[m.type]).alias(m.column)
        for m in layout.metrics
    ]
    return clean.select(*ids, *scores)


def _family_scores(layout: SheetLayout, family: Family) -> Column:
    cells = [F.col(f"`{m.column}`").cast("string") for m in layout.metrics if m.type == family.type]
    return F.transform(F.array(*cells), lambda cell: rating_score(cell, family))


def row_scores(layout: SheetLayout) -> Column:
    """The scores of a sheet row as one array, in id order; 0.0 marks an unrated cell.

    One small function goes over the cells of each family. Spelt out for every
    column, the same work gives a method too long for the JVM to compile.
    """
    present = dict.fromkeys(m.type for m in layout.ordered_metrics)
    return F.concat(*[_family_scores(layout, FAMILIES[t]) for t in present])


def unpivot_cells(rows: DataFrame, layout: SheetLayout, ids: list[str]) -> DataFrame:
    """One row per input row and metric column, with the raw cell text.

    A single ``unpivot`` (one Expand over one scan) emits every cell. Each
    metric column is renamed to its id rank (``metric_order``: TC columns in
    sheet order, then EFF columns), so the unpivot's name column is the rank
    itself and the code and type are read by position from literal arrays;
    the plan stays narrow enough for whole-stage code generation.
    """
    ordered = layout.ordered_metrics
    rank = {m.column: i for i, m in enumerate(ordered, start=1)}
    renamed = rows.select(*ids, *[
        F.col(f"`{m.column}`").cast("string").alias(f"m{rank[m.column]}") for m in layout.metrics
    ])
    values = [f"m{rank[m.column]}" for m in layout.metrics]
    long = renamed.unpivot(ids, values, "_metric", "raw")
    order = F.substring(F.col("_metric"), 2, 10).cast("int")
    codes = F.array(*[F.lit(m.code) for m in ordered])
    types = F.array(*[F.lit(m.type) for m in ordered])
    return long.select(
        *ids,
        F.element_at(codes, order).alias("metric_code"),
        F.element_at(types, order).alias("type"),
        order.alias("metric_order"),
        "raw",
    )


def cell_score(raw: Column, type_col: Column) -> Column:
    """Score of a raw cell under the scale of its family column ('TC' or 'EFF')."""
    return (
        F.when(type_col == "TC", rating_score(raw, FAMILIES["TC"]))
        .otherwise(rating_score(raw, FAMILIES["EFF"]))
    )


def scored_cells(rows: DataFrame, layout: SheetLayout, ids: list[str]) -> DataFrame:
    """Every metric cell with its score; 0.0 marks an unrated cell."""
    cells = unpivot_cells(rows, layout, ids)
    return cells.withColumn("score_numeric", cell_score(F.col("raw"), F.col("type")))


def scored_rows(sheet: DataFrame, layout: SheetLayout, ids: tuple[str, ...]) -> DataFrame:
    """Cleaned sheet rows with country, report_date, the columns ``ids`` and the array ``scores``.

    Cells are scored right at the scan, so that no later step carries their texts.
    """
    columns = dict.fromkeys((layout.key, layout.date, *ids))
    scored = drop_null_keys(sheet, layout).select(
        *[F.col(f"`{c}`") for c in columns], row_scores(layout).alias("scores"))
    return filter_valid_dates(with_country_and_date(scored, layout)).select(
        "country", "report_date", *[F.col(f"`{c}`") for c in ids], "scores")


def unpivot_scores(scored: DataFrame, layout: SheetLayout, ids: list[str]) -> DataFrame:
    """The rated cells (score above 0) of ``scored_rows``: ``ids``, metric_code, type, metric_order, score_numeric.

    A sheet row gives dozens of cells, so join other tables to ``scored`` first.
    """
    ordered = layout.ordered_metrics
    codes = F.array(*[F.lit(m.code) for m in ordered])
    types = F.array(*[F.lit(m.type) for m in ordered])
    places = [str(i) for i in range(1, len(ordered) + 1)]
    wide = scored.select(*ids, *[F.get("scores", F.lit(i)).alias(p) for i, p in enumerate(places)])
    cells = wide.unpivot(ids, places, "_metric", "score_numeric")
    order = F.col("_metric").cast("int")
    return filter_scored(cells).select(
        *ids,
        F.element_at(codes, order).alias("metric_code"),
        F.element_at(types, order).alias("type"),
        order.alias("metric_order"),
        "score_numeric",
    )


def metric_totals(scored: DataFrame, layout: SheetLayout, ids: list[str]) -> DataFrame:
    """The rated cells of ``scored_rows``, added up by ``ids`` and metric: ``ids``, metric_code, type,
    metric_order, score_sum, n_facts.

    Whole sheet rows are added up before they are taken apart into metrics.
    """
    cells = [F.get("scores", F.lit(i)) for i in range(len(layout.metrics))]
    merged = scored.groupBy(*ids).agg(F.array(*[F.sum(c) for c in cells]).alias("sums"),
                                      F.array(*[F.count_if(c > 0) for c in cells]).alias("counts"))
    per_metric = F.array(*[F.struct(
        F.lit(m.code).alias("metric_code"), F.lit(m.type).alias("type"), F.lit(i + 1).alias("metric_order"),
        F.get("sums", F.lit(i)).alias("score_sum"), F.get("counts", F.lit(i)).alias("n_facts"),
    ) for i, m in enumerate(layout.ordered_metrics)])
    return merged.select(*ids, F.inline(per_metric)).filter(F.col("n_facts") > 0)


def ratings_long(sheet: DataFrame, layout: SheetLayout) -> DataFrame:
    """Long ratings of the cleaned rows: row_id, country, report_date, metric_code, type, score_numeric."""
    long = unpivot_scores(scored_rows(sheet, layout, ("row_id",)), layout, ["row_id", "country", "report_date"])
    return long.select("row_id", "country", "report_date", "metric_code", "type", "score_numeric")


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; a column missing from a source is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def filter_scored(df: DataFrame, score_col: str = "score_numeric") -> DataFrame:
    """Keep real ratings: scores that are not null and above 0."""
    return df.filter(F.col(score_col) > 0)
