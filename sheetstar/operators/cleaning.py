"""Row cleaning of the ratings sheet: blank rows, missing keys and bad dates.

The order of the rules matters: blank rows go first, then rows without a
country, then rows whose report date does not parse. Every rule is a row-wise
filter, so Catalyst pushes the key check down to the Parquet scan and the
cleaning never shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetstar.functions.dates import with_report_date
from sheetstar.functions.text import normalize_key
from sheetstar.operators.headers import SheetLayout


def any_cell_filled(layout: SheetLayout) -> Column:
    """True unless every sheet cell (metadata excluded) is null."""
    return reduce(lambda a, b: a | b, [F.col(f"`{c}`").isNotNull() for c in layout.columns])


def drop_blank_rows(sheet: DataFrame, layout: SheetLayout) -> DataFrame:
    """Remove rows in which every sheet cell is null."""
    return sheet.filter(any_cell_filled(layout))


def drop_null_keys(sheet: DataFrame, layout: SheetLayout) -> DataFrame:
    """Remove rows whose first column is null; row_id keeps the order."""
    return sheet.filter(F.col(f"`{layout.key}`").isNotNull())


def with_country_and_date(sheet: DataFrame, layout: SheetLayout) -> DataFrame:
    """Add the normalised ``country`` and the parsed ``report_date`` columns.

    The raw date column keeps its name under ``report_date_raw`` when the
    sheet itself calls it ``report_date``.
    """
    layout.require_star_inputs()
    out = sheet
    source = layout.date
    if layout.date == "report_date":
        out = out.withColumnRenamed("report_date", "report_date_raw")
        source = "report_date_raw"
    out = out.withColumn("country", normalize_key(F.col(f"`{layout.key}`")))
    return with_report_date(out, source, "report_date")


def clean_sheet(sheet: DataFrame, layout: SheetLayout) -> DataFrame:
    """Sheet rows that survive the cleaning, with ``country`` and ``report_date``.

    A blank row always has a null first column, so the blank-row rule is
    implied by the key rule here; only the quarantine report needs it. The
    filter then touches just the key and date columns, which the Parquet
    reader can prune and push down.
    """
    return filter_valid_dates(with_country_and_date(drop_null_keys(sheet, layout), layout))


def quarantine(sheet: DataFrame, layout: SheetLayout) -> DataFrame:
    """Rows the cleaning drops, with the first reason that applies.

    Reasons: ``blank`` (every sheet cell null), ``null_key`` (no country),
    ``bad_date`` (report date null or unreadable).
    """
    layout.require_star_inputs()
    # Only what the reasons need goes on, not the texts of all cells.
    checked = sheet.select("row_id", "source_file", F.col(f"`{layout.date}`").alias("_date"),
                           any_cell_filled(layout).alias("_filled"),
                           F.col(f"`{layout.key}`").isNotNull().alias("_keyed"))
    reason = (
        F.when(~F.col("_filled"), F.lit("blank"))
        .when(~F.col("_keyed"), F.lit("null_key"))
        .when(F.col("_parsed_date").isNull(), F.lit("bad_date"))
    )
    return (
        with_report_date(checked, "_date", "_parsed_date").select("row_id", "source_file", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def filter_valid_dates(df: DataFrame, date_col: str = "report_date") -> DataFrame:
    """Keep rows whose parsed date is not null."""
    return df.filter(F.col(date_col).isNotNull())
