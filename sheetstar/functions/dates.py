"""Free-text report dates: an ordered list of formats, tried in turn.

Each format must match the whole stripped text. Numeric fields take one or
two digits and years exactly four, so two-digit years never parse. English
month names match in any case, as three letters or in full. A missing day
is the 1st, a missing month January and a missing time midnight. The first
format that yields a real calendar date wins, which makes ``3/4/2021`` the
4th of March and ``13/4/2021`` the 13th of April.

A text of an accepted shape is rewritten as year, month and day and then cast
to a timestamp without time zone; parsing therefore never depends on the
session time zone, never shifts across daylight-saving gaps and never raises
under ANSI mode.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetstar.functions.text import strip

# The accepted report-date formats, in the order they are tried.
DATE_FORMATS = (
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-M-d",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "d MMM yyyy",
    "d MMMM yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "MMM yyyy",
    "MMMM yyyy",
    "yyyy-MM",
    "yyyy",
)

# English month names, three-letter and full, with their month numbers.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december")

# Shape signature of a stripped text: a four-digit run becomes Y, a one- or
# two-digit run N, other digit runs several of these letters, and a word A;
# everything else (separators and spaces) is kept. Per signature: the formats
# it stands for, the primary reading first. "N/N/Y" has a second, day-first
# reading that is tried when the month-first one is not a real date; the
# others with two formats differ in how the month's name is written.
_SHAPES = {
    "Y-N-N N:N:N": ("yyyy-MM-dd HH:mm:ss",),
    "Y-N-NAN:N:N": ("yyyy-MM-dd'T'HH:mm:ss",),
    "Y-N-N": ("yyyy-M-d",),
    "Y/N/N": ("yyyy/M/d",),
    "N/N/Y": ("M/d/yyyy", "d/M/yyyy"),
    "N A Y": ("d MMM yyyy", "d MMMM yyyy"),
    "A N, Y": ("MMM d, yyyy", "MMMM d, yyyy"),
    "A Y": ("MMM yyyy", "MMMM yyyy"),
    "Y-N": ("yyyy-MM",),
    "Y": ("yyyy",),
}
_YEAR_FIRST = [s for s in _SHAPES if s.startswith("Y")]


def _literal_map(pairs: dict) -> Column:
    return F.create_map(*[F.lit(x) for pair in pairs.items() for x in pair])


_MONTHS = {name: number for names in (MONTH_ABBREVIATIONS, MONTH_NAMES) for number, name in enumerate(names, start=1)}


def _signature(text: Column) -> Column:
    """Plain replacements, several times as fast as patterns on a column that every job reads."""
    shape = F.translate(text, string.digits + string.ascii_letters, "0" * 10 + "A" * 52)
    for run, sign in (("0000", "Y"), ("00", "N"), ("0", "N"), *[("AA", "A")] * 4):  # words of up to 16 letters
        shape = F.replace(shape, F.lit(run), F.lit(sign))
    return shape


def _readings(text: Column, signature: Column) -> tuple[Column, Column]:
    """(primary reading, alternative reading) of one stripped text."""
    def stamp(*fields: Column) -> Column:
        return F.concat_ws("-", *fields).try_cast("timestamp_ntz")

    def part(separator: str, place: int) -> Column:
        return F.split_part(text, F.lit(separator), F.lit(place))

    def month(place: int) -> Column:
        # No date has a month 0, so an unknown word gives null.
        return F.coalesce(F.try_element_at(_literal_map(_MONTHS), F.lower(part(" ", place))), F.lit(0)).cast("string")

    primary = (
        F.when(signature.isin(_YEAR_FIRST), F.replace(text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz"))
        .when(signature == "N/N/Y", stamp(part("/", 3), part("/", 1), part("/", 2)))
        .when(signature == "N A Y", stamp(part(" ", 3), month(2), part(" ", 1)))
        .when(signature == "A N, Y", stamp(part(" ", 3), month(1), F.replace(part(" ", 2), F.lit(","), F.lit(""))))
        .when(signature == "A Y", stamp(part(" ", 2), month(1)))
    )
    return primary, F.when(signature == "N/N/Y", stamp(part("/", 3), part("/", 2), part("/", 1)))


_STAGE_COLUMNS = ("_date_text", "_date_signature")


def _staged(df: DataFrame, source: str) -> DataFrame:
    text = df.withColumn("_date_text", strip(F.col(f"`{source}`")))
    return text.withColumn("_date_signature", _signature(F.col("_date_text")))


def _staged_readings() -> tuple[Column, Column]:
    return _readings(*[F.col(c) for c in _STAGE_COLUMNS])


def _behind_generate(staged: DataFrame, out: str, value: Column) -> DataFrame:
    """Add ``value`` as ``out`` through a one-row ``explode``.

    A filter on ``out`` would otherwise be pushed below the staging
    projection with every staged piece inlined into it many times over,
    producing code too large to compile. Predicates on a generator's
    output stay above the Generate node. ``transform`` keeps the reading out
    of the code generated for the steps around it: together they give a
    method too long for the JVM to compile, which then runs many times slower.
    """
    others = [F.col(f"`{c}`") for c in staged.columns if c not in _STAGE_COLUMNS]
    return staged.select(*others, F.explode(F.transform(F.array(value), lambda x: x)).alias(out))


def parse_report_date(col: Column) -> Column:
    """Parse free text into ``timestamp_ntz``; null, junk and impossible dates give null.

    A self-contained column expression; on large tables prefer
    ``with_report_date``, which computes the shared pieces once per row.
    """
    text = strip(col)
    return F.coalesce(*_readings(text, _signature(text)))


def with_report_date(df: DataFrame, source: str, out: str = "report_date") -> DataFrame:
    """Add ``out``, the parsed ``source`` column.

    The stripped text and its signature are computed once per row in their
    own projection, and the date is then read with at most two casts.
    """
    return _behind_generate(_staged(df, source), out, F.coalesce(*_staged_readings()))


def with_report_date_format(df: DataFrame, source: str, out: str = "format") -> DataFrame:
    """Add ``out``: the first format of DATE_FORMATS that reads ``source``,
    ``'null'`` for a null cell and ``'unparsed'`` when none reads it."""
    primary, alternative = _staged_readings()
    signature = F.col("_date_signature")
    first_name = F.try_element_at(_literal_map({s: names[0] for s, names in _SHAPES.items()}), signature)
    second_name = F.try_element_at(_literal_map({s: names[-1] for s, names in _SHAPES.items()}), signature)
    in_full = F.regexp_like("_date_text", F.lit("[A-Za-z]{4}"))
    name = (
        F.when(primary.isNotNull() & in_full, second_name)
        .when(primary.isNotNull(), first_name)
        .when(alternative.isNotNull(), second_name)
        .otherwise(F.lit("unparsed"))
    )
    fmt = F.when(F.col(f"`{source}`").isNull(), F.lit("null")).otherwise(name)
    return _behind_generate(_staged(df, source), out, fmt)
