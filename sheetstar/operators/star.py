"""The ratings star: country and metric dimensions, the fact table and the view.

Plan shape, chosen for very large sheets:

* The country dimension only needs the key, the date and ``row_id``. It is
  built from a narrow scan, aggregated to one row per (country, continent)
  with partial aggregation, ranked by first appearance and checkpointed, so
  its size is known before any join uses it.
* The fact rows come from one wide scan that scores every cell into an array
  per row; then row filters, broadcast joins with the size-checked lookup and
  country dimension, and last one ``unpivot`` (an Expand) that emits the rated
  cells, so that no join meets the dozens of cells of a row.
* Metric ids need only the set of rated metrics, found by a single
  one-row aggregation; the id is then a literal lookup, not a join.
* The view joins facts to the country dimension (broadcast when its
  checked size allows, shuffled otherwise); its metric columns are carried
  on the facts, because every fact's metric is in the metric dimension.

Country names are joined in normalised form. A hot country (a third of all
rows) never meets a shuffle on the fact side while the dimensions are
broadcast; beyond the broadcast limit, adaptive skew-join handling splits it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sheetstar.functions.text import normalize_key
from sheetstar.operators.cleaning import clean_sheet
from sheetstar.operators.headers import LookupLayout, SheetLayout, lookup_layout, sheet_layout
from sheetstar.operators.ranking import dense_ids
from sheetstar.operators.scoring import metric_totals, scored_rows, unpivot_scores

# Largest dimension or lookup that is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000

VIEW_COLUMNS = ("country_id", "country", "continent", "report_date",
                "metric_code", "type", "score_numeric")
FACT_COLUMNS = ("country_id", "metric_id", "report_date", "score_numeric")


class DuplicateLookupKeys(ValueError):
    """The lookup lists a country more than once, which multiplies facts."""


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint when its size check passes, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def normalized_lookup(lookup: DataFrame, layout: LookupLayout | None = None) -> DataFrame:
    """Lookup rows as (lookup_key, continent); null keys match nothing and are dropped."""
    layout = layout or lookup_layout(lookup)
    return (
        lookup.select(
            normalize_key(F.col(f"`{layout.key}`")).alias("lookup_key"),
            F.col(f"`{layout.continent}`").cast("string").alias("continent"),
        )
        .filter(F.col("lookup_key").isNotNull())
    )


def enrich(rows: DataFrame, lookup_keyed: DataFrame) -> DataFrame:
    """Left join on the normalised country: one row per matching lookup row,
    or one row with a null continent; duplicate keys repeat the row."""
    joined = rows.join(lookup_keyed, rows["country"] == lookup_keyed["lookup_key"], "left")
    return joined.drop("lookup_key")


def duplicate_lookup_keys(lookup_keyed: DataFrame) -> DataFrame:
    """Keys held by two or more lookup rows: key, n_rows, n_continents (null counts)."""
    return (
        lookup_keyed.groupBy(F.col("lookup_key").alias("key"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            (F.count_distinct("continent")
             + F.max(F.col("continent").isNull().cast("int"))).alias("n_continents"),
        )
        .filter(F.col("n_rows") >= 2)
    )


def ids_by_order(layout: SheetLayout, ids: dict[str, int]) -> Column:
    """The metric id of a cell by its ``metric_order``; ``ids`` has them by metric code."""
    in_order = F.array(*[F.lit(ids.get(m.code)).cast("long") for m in layout.ordered_metrics])
    return F.element_at(in_order, F.col("metric_order"))


_DIM_METRIC_SCHEMA = T.StructType([
    T.StructField("metric_code", T.StringType(), False),
    T.StructField("type", T.StringType(), False),
    T.StructField("metric_id", T.LongType(), False),
])


@dataclass
class Star:
    """Lazily built star over one sheet and one lookup.

    ``dim_country`` is materialised on first use (it is small, read several
    times and decides the broadcast); everything else stays lazy.
    """

    sheet: DataFrame
    lookup: DataFrame
    layout: SheetLayout
    max_broadcast_rows: int = MAX_BROADCAST_ROWS
    stored: DataFrame | None = None  # scored rows, once store_rows has written them

    @cached_property
    def lookup_keyed(self) -> DataFrame:
        return normalized_lookup(self.lookup)

    @cached_property
    def _lookup_side(self) -> DataFrame:
        return small_side(self.lookup_keyed, self.max_broadcast_rows)

    @cached_property
    def clean(self) -> DataFrame:
        """Surviving sheet rows with ``country`` and parsed ``report_date``."""
        return clean_sheet(self.sheet, self.layout)

    def scored_with(self, extra: tuple[str, ...] = ()) -> DataFrame:
        """Cleaned rows: row_id, country, report_date, the ``extra`` sheet columns and all scores as one array."""
        if self.stored is not None and set(extra) <= set(self.stored.columns):
            return self.stored
        return scored_rows(self.sheet, self.layout, ("row_id", *extra))

    def store_rows(self, path: str, extra: tuple[str, ...] = ()) -> Star:
        """The same star over its scored rows, which are stored at ``path`` first.

        Dimensions and facts then read these few columns. Otherwise each of
        them cleans and scores the whole sheet again.
        """
        self.scored_with(extra).write.parquet(path)
        return replace(self, stored=self.sheet.sparkSession.read.parquet(path))

    @cached_property
    def enriched(self) -> DataFrame:
        """row_id, country, continent: cleaned rows after the lookup join."""
        cleaned = self.clean if self.stored is None else self.stored
        narrow = cleaned.select("row_id", "country", "report_date")
        return enrich(narrow, self._lookup_side).select("row_id", "country", "continent")

    @cached_property
    def dim_country(self) -> DataFrame:
        """country, continent, country_id; ids follow each country's first row_id."""
        pairs = (
            self.enriched.groupBy("country", "continent")
            .agg(F.min("row_id").alias("first_row"))
            .checkpoint()
        )
        firsts = pairs.groupBy("country").agg(F.min("first_row").alias("first_row"))
        ids = dense_ids(firsts, "first_row", "country_id").select("country", "country_id")
        return (
            pairs.join(ids, "country")
            .select("country", "continent", "country_id")
            .checkpoint()
        )

    @cached_property
    def _dim_country_side(self) -> DataFrame:
        return small_side(self.dim_country, self.max_broadcast_rows)

    def cells_with(self, extra: tuple[str, ...] = (), countries: DataFrame | None = None) -> DataFrame:
        """Rated cells: row_id, country, continent, report_date, the ``extra``
        sheet columns, metric_code, type, metric_order and score_numeric.
        Lookup duplicates repeat cells.

        The columns of ``countries`` are joined on country, while a sheet row
        is still one row; a continent there takes the place of the lookup's.
        """
        rows = enrich(self.scored_with(extra), self._lookup_side)
        added = []
        if countries is not None:
            added = [c for c in countries.columns if c not in ("country", "continent")]
            rows = rows.drop(*[c for c in countries.columns if c != "country"]).join(countries, "country")
        return unpivot_scores(rows, self.layout, ["row_id", "country", "continent", "report_date", *added, *extra])

    @cached_property
    def cells(self) -> DataFrame:
        return self.cells_with()

    @cached_property
    def rated_metrics(self) -> list:
        """Metrics with at least one score above 0, in id order (TC first, sheet order).

        One aggregation of the cleaned sheet to a single row of flags.
        """
        metrics = self.layout.ordered_metrics
        flags = [F.bool_or(F.get("scores", F.lit(i)) > 0).alias(f"m{i}") for i in range(len(metrics))]
        rated = self.scored_with().agg(*flags).first()
        return [m for m, found in zip(metrics, rated, strict=True) if found]

    @cached_property
    def dim_metric(self) -> DataFrame:
        rows = [(m.code, m.type, i) for i, m in enumerate(self.rated_metrics, start=1)]
        return self.sheet.sparkSession.createDataFrame(rows, _DIM_METRIC_SCHEMA)

    @cached_property
    def fact(self) -> DataFrame:
        """country_id, metric_id, report_date, score_numeric; duplicates kept."""
        metric_ids = {m.code: i for i, m in enumerate(self.rated_metrics, start=1)}
        ids = self.dim_country.select("country", "country_id").distinct()
        return self.cells_with(countries=small_side(ids, self.max_broadcast_rows)).select(
            "country_id",
            ids_by_order(self.layout, metric_ids).alias("metric_id"),
            "report_date",
            "score_numeric",
        )

    def view_with(self, extra: tuple[str, ...] = ()) -> DataFrame:
        """The view plus ``extra`` columns carried from the sheet rows or cells
        (for example ``metric_order`` or ``file_time``)."""
        carried = tuple(c for c in extra if c != "metric_order")
        return self.cells_with(carried, self._dim_country_side).select(*VIEW_COLUMNS, *extra)

    def _view_rows(self, extra: tuple[str, ...] = ()) -> DataFrame:
        """Scored sheet rows with their continent, each as often as the view shows its cells.

        A country's continents are those of its lookup rows, or null without
        any, so no dimension has to be built first.
        """
        rows = enrich(self.scored_with(extra), self._lookup_side).drop("continent")
        return enrich(rows, small_side(self.lookup_keyed.distinct(), self.max_broadcast_rows))

    def ratings_with(self, extra: tuple[str, ...] = ()) -> DataFrame:
        """The rows of ``view_with`` without country_id, from a single scan of the sheet."""
        carried = tuple(c for c in extra if c != "metric_order")
        cells = unpivot_scores(self._view_rows(carried), self.layout, ["country", "continent", "report_date", *carried])
        return cells.select(*[c for c in VIEW_COLUMNS if c != "country_id"], *extra)

    def totals_by_metric(self, *keys: str) -> DataFrame:
        """The ratings added up by ``keys`` (of country, continent and report_date) and metric."""
        return metric_totals(self._view_rows(), self.layout, list(keys))

    @cached_property
    def ratings(self) -> DataFrame:
        """The dashboard view without country_id, for reports that don't show ids."""
        return self.ratings_with()

    @cached_property
    def view(self) -> DataFrame:
        """The dashboard view: each fact joined to every dimension row of its
        country (k continents give k * k rows per cell)."""
        return self.view_with()

    def check_lookup(self, allow_duplicates: bool) -> DataFrame:
        """Duplicate lookup keys; raises unless ``allow_duplicates``."""
        dups = duplicate_lookup_keys(self.lookup_keyed)
        if not allow_duplicates:
            found = dups.limit(6).collect()
            if found:
                keys = ", ".join(repr(r["key"]) for r in found[:5]) + (" and more" if len(found) > 5 else "")
                raise DuplicateLookupKeys(f"lookup keys listed more than once: {keys}")
        return dups


def build_star(sheet: DataFrame, lookup: DataFrame,
               max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> Star:
    """Star over ``sheet`` (sheet cells plus row_id metadata) and ``lookup``.

    Fails clearly when the sheet has no report-date or no metric column, or
    when two headers normalise to the same name.
    """
    layout = sheet_layout(sheet)
    layout.require_star_inputs()
    return Star(sheet, lookup, layout, max_broadcast_rows)


def dashboard_view(dim_country: DataFrame, dim_metric: DataFrame, fact: DataFrame) -> DataFrame:
    """The view over stored tables: inner joins of the fact to both dimensions on ids."""
    return (
        fact.join(dim_country, "country_id")
        .join(dim_metric, "metric_id")
        .select(*VIEW_COLUMNS)
    )
