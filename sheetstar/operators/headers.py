"""Header normalisation and column roles of the ratings sheet and the lookup.

Sheets arrive with unknown layouts: the country is the first column, the
report date is found by name and the metrics by prefix. These decisions are
made once, on the driver, from the schema alone; no data is read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns added by the landing process rather than typed in the sheet.
SHEET_METADATA = ("source_file", "file_time", "row_id")

_METRIC_DIGITS = re.compile(r"^r(\d+)$")


class SheetLayoutError(ValueError):
    """The sheet lacks a required column, or two headers collide."""


def normalize_sheet_header(name: str) -> str:
    """Strip, lower-case, newlines to spaces, then one pass of two spaces to one."""
    return name.strip().lower().replace("\n", " ").replace("  ", " ")


def normalize_lookup_header(name: str) -> str:
    """Lookup headers are only stripped and lower-cased."""
    return name.strip().lower()


def metric_role(normalized: str) -> str | None:
    """'TC', 'EFF' or None for a normalised sheet header (prefixes are literal)."""
    if normalized.startswith("r.") or _METRIC_DIGITS.match(normalized):
        return "TC"
    if normalized.startswith("io"):
        return "EFF"
    return None


def metric_code(normalized: str) -> str:
    """Upper-cased header; ``r7`` is written ``R.7`` like the sheet's own ``R.7``."""
    digits = _METRIC_DIGITS.match(normalized)
    if digits:
        return f"R.{digits.group(1)}"
    return normalized.upper()


@dataclass(frozen=True)
class Metric:
    column: str  # stored column name
    code: str  # metric_code, e.g. R.10 or IO3
    type: str  # 'TC' or 'EFF'
    position: int  # 1-based sheet position


@dataclass(frozen=True)
class SheetLayout:
    """Roles of the sheet's stored columns, in sheet order."""

    columns: tuple[str, ...]  # sheet cells, metadata excluded
    normalized: tuple[str, ...]
    roles: tuple[str, ...]
    key: str
    date: str | None
    metrics: tuple[Metric, ...] = field(default=())

    @property
    def ordered_metrics(self) -> tuple[Metric, ...]:
        """TC metrics in sheet order, then EFF metrics in sheet order."""
        tc = [m for m in self.metrics if m.type == "TC"]
        eff = [m for m in self.metrics if m.type == "EFF"]
        return tuple(tc + eff)

    def require_star_inputs(self) -> None:
        if self.date is None:
            raise SheetLayoutError("the sheet has no report-date column")
        if not self.metrics:
            raise SheetLayoutError("the sheet has no metric column (r.* or io*)")


def sheet_layout(sheet: DataFrame | T.StructType, metadata=SHEET_METADATA) -> SheetLayout:
    """Find the role of every sheet column from the schema.

    Raises SheetLayoutError when two normalised names collide.
    """
    schema = sheet.schema if isinstance(sheet, DataFrame) else sheet
    columns = tuple(f.name for f in schema.fields if f.name not in metadata)
    if not columns:
        raise SheetLayoutError("the sheet has no columns")
    normalized = tuple(normalize_sheet_header(c) for c in columns)
    seen: dict[str, str] = {}
    for original, norm in zip(columns, normalized):
        if norm in seen:
            raise SheetLayoutError(
                f"headers {seen[norm]!r} and {original!r} both normalise to {norm!r}"
            )
        seen[norm] = original
    roles = []
    date = None
    metrics = []
    for position, (original, norm) in enumerate(zip(columns, normalized), start=1):
        if position == 1:
            roles.append("country")
        elif date is None and ("report date" in norm or "report_date" in norm):
            roles.append("report_date")
            date = original
        elif metric_role(norm):
            kind = metric_role(norm)
            roles.append(kind)
            metrics.append(Metric(original, metric_code(norm), kind, position))
        else:
            roles.append("other")
    return SheetLayout(columns, normalized, tuple(roles), columns[0], date, tuple(metrics))


@dataclass(frozen=True)
class LookupLayout:
    key: str
    continent: str


def lookup_layout(lookup: DataFrame) -> LookupLayout:
    """The lookup's key column (``pays`` or else the first) and continent column."""
    names = list(lookup.columns)
    normalized = [normalize_lookup_header(c) for c in names]
    key = names[normalized.index("pays")] if "pays" in normalized else names[0]
    if "continent" not in normalized:
        raise SheetLayoutError("the lookup has no continent column")
    return LookupLayout(key, names[normalized.index("continent")])


_HEADER_SCHEMA = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("header", T.StringType(), False),
    T.StructField("normalized", T.StringType(), False),
    T.StructField("role", T.StringType(), False),
    T.StructField("metric_code", T.StringType(), True),
])


def header_roles(spark: SparkSession, sheet: DataFrame, lookup: DataFrame) -> DataFrame:
    """One row per sheet and lookup column with its normalised name and role.

    Fails when sheet names collide, or when the sheet has no report-date or
    metric column.
    """
    layout = sheet_layout(sheet)
    layout.require_star_inputs()
    rows = []
    for position, (header, norm, role) in enumerate(
        zip(layout.columns, layout.normalized, layout.roles), start=1
    ):
        code = metric_code(norm) if role in ("TC", "EFF") else None
        rows.append(("sheet", position, header, norm, role, code))
    for position, header in enumerate(lookup.columns, start=1):
        norm = normalize_lookup_header(header)
        if position == 1 or norm == "pays":
            role = "country"
        elif norm == "continent":
            role = "continent"
        else:
            role = "other"
        rows.append(("lookup", position, header, norm, role, None))
    return spark.createDataFrame(rows, _HEADER_SCHEMA)


def normalize_headers(df: DataFrame, collapse: bool = True) -> DataFrame:
    """``df`` with normalised column names: sheet rules when ``collapse``
    (newlines and double spaces too), lookup rules otherwise.

    Raises SheetLayoutError when two names collide afterwards.
    """
    rule = normalize_sheet_header if collapse else normalize_lookup_header
    names = [rule(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise SheetLayoutError(f"normalised headers collide: {names}")
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: dict[str, str] | None = None,
                   first: str | None = None) -> DataFrame:
    """Rename the first column to ``first`` and others by ``mapping``; absent names are ignored."""
    names = list(df.columns)
    if first is not None and names:
        names[0] = first
    mapping = mapping or {}
    return df.toDF(*[mapping.get(n, n) for n in names])
