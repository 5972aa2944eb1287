"""Query interface to the star schema: sales with any attribute of any dimension, for reports."""

import datetime
import functools
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    grouping,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from starloom.functions.calendar import (
    CALENDAR_PARTS,
    MONTHS,
    in_month,
    in_range,
    in_year,
)
from starloom.functions.money import money_sum
from starloom.functions.packed_ids import pack_id_columns
from starloom.operators.folding import Transform, aggregate_by_key, partial_sums
from starloom.operators.joins import KeySource, fits_broadcast, lookup
from starloom.plans.dimensions import (
    build_dim_article,
    build_dim_customer,
    build_dim_date,
    build_dim_region,
)
from starloom.plans.fact import (
    HOT_KEYS,
    SALE_MONTH,
    to_sales_rows,
    is_well_formed,
    build_sales_key_source,
)
from starloom.schemas import (
    DEFAULT_YEAR,
    DIM_ARTICLE,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_REGION,
    FACT_SALES,
    Table,
)
from starloom.scratch import materialize
from starloom.sources.feeds import Feeds
from starloom.sources.store import TableStore

# The dimensions that grow with the business. Customers come first, so that their long ids can be
# dropped before the article join.
_GROWING_DIMENSIONS = (DIM_CUSTOMER, DIM_ARTICLE)
_GROWING_KEYS = frozenset(table.key for table in _GROWING_DIMENSIONS)


def units() -> Column:
    return count("*").alias("units")


def revenue() -> Column:
    return money_sum("price").alias("revenue")


def rollup_aggs() -> list[Column]:
    """Return aggregates that roll up ``units`` and ``revenue`` from a finer grain."""
    return [F.sum("units").alias("units"), money_sum("revenue").alias("revenue")]


class Dimensions:
    """The dimension tables of a star schema, each planned lazily on first access."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self.table = functools.cache(load_table)

    def keys(self, table: Table) -> DataFrame:
        """Return the dimension keys that a sale may reference, possibly with duplicates."""
        return self.table(table.name).select(table.key)


class StagedDimensions(Dimensions):
    """Dimensions built on demand from staged feeds. Keys are read directly from the feeds."""

    def __init__(self, feeds: Feeds, year: int):
        builders = {
            DIM_REGION.name: lambda: build_dim_region(feeds.customers.sparkSession),
            DIM_DATE.name: lambda: build_dim_date(feeds.weather, year),
            DIM_CUSTOMER.name: lambda: build_dim_customer(feeds.customers),
            DIM_ARTICLE.name: lambda: build_dim_article(feeds.articles),
        }
        super().__init__(lambda name: builders[name]())
        self._feeds = feeds

    def keys(self, table: Table) -> DataFrame:
        feed = self._feeds.customers if table is DIM_CUSTOMER else self._feeds.articles
        return feed.select(table.key)


@dataclass(frozen=True)
class Star:
    """One year of sales and their dimensions. Only the dimensions that a query needs are joined.

    ``unchecked_keys`` are the foreign keys for which ``lines`` may still contain orphan rows. The
    join that fetches a dimension's attributes also drops those rows. ``summaries`` are materialized
    aggregates that can be rolled up to coarser grains. ``hot_keys`` are the skewed keys detected
    during the load.
    """

    lines: DataFrame
    dimensions: Dimensions
    year: int
    unchecked_keys: frozenset[str] = frozenset()
    summaries: tuple[DataFrame, ...] = ()
    hot_keys: DataFrame | None = None

    @classmethod
    def from_feeds(cls, feeds: Feeds, year: int = DEFAULT_YEAR) -> "Star":
        """Build a lazy plan for the star that loading these feeds would publish."""
        lines = _get_well_formed_sales(feeds.transactions, year)
        return cls(lines, StagedDimensions(feeds, year), year, _GROWING_KEYS)

    @classmethod
    def from_store(cls, store: TableStore, year: int | None = None) -> "Star":
        """Read one year from the store's current release, by default the first year loaded."""
        snapshot = store.snapshot()
        year = year or snapshot.notes["year"]

        def read_table(name: str) -> DataFrame:
            df = snapshot.read(name)
            has_other_years = (
                get_stored_years(snapshot) != [year] and "date" in df.columns
            )
            return df.where(in_year(col("date"), year)) if has_other_years else df

        hot_keys = snapshot.read(HOT_KEYS) if HOT_KEYS in snapshot.tables else None
        return cls(
            read_table(FACT_SALES.name), Dimensions(read_table), year, hot_keys=hot_keys
        )

    @functools.cached_property
    def key_source(self) -> KeySource:
        return build_sales_key_source(self.lines, known=self.hot_keys)

    @property
    def regions(self) -> DataFrame:
        return self.dimensions.table(DIM_REGION.name)

    @property
    def dates(self) -> DataFrame:
        return self.dimensions.table(DIM_DATE.name)

    @property
    def customers(self) -> DataFrame:
        return self.dimensions.table(DIM_CUSTOMER.name)

    @property
    def articles(self) -> DataFrame:
        return self.dimensions.table(DIM_ARTICLE.name)

    def with_transactions(self, transactions: DataFrame) -> "Star":
        """Return a star with the same dimensions and sales from the given staged transactions."""
        lines = _get_well_formed_sales(transactions, self.year)
        return Star(lines, self.dimensions, self.year, _GROWING_KEYS)

    def where(self, condition: Column) -> "Star":
        """Filter sales by a condition on fact table columns."""
        return replace(self, lines=self.lines.where(condition), summaries=())

    def between(self, start: datetime.date, stop: datetime.date) -> "Star":
        """Filter sales to the date range ``[start, stop)``, reading only the matching months."""
        condition = in_range(col("date"), start, stop)
        if SALE_MONTH in self.lines.columns:
            month_starts = (datetime.date(self.year, month, 1) for month in MONTHS)
            months = [
                date.month
                for date in month_starts
                if start.replace(day=1) <= date < stop
            ]
            condition &= col(SALE_MONTH).isin(months)
        return self.where(condition)

    def before(self, stop: datetime.date) -> "Star":
        return self.between(datetime.date(self.year, 1, 1), stop)

    def in_months(self, months: Sequence[int]) -> "Star":
        """Filter sales to the given months, pruning the files or row groups of other months."""
        if SALE_MONTH in self.lines.columns:
            return self.where(col(SALE_MONTH).isin(list(months)))
        conditions = [in_month(col("date"), self.year, month) for month in months]
        return self.where(functools.reduce(operator.or_, conditions, lit(False)))

    def in_region(self, name: str) -> "Star":
        """Filter customers, and therefore their sales, to one region."""
        region = broadcast(self.regions.where(col("region_name") == name))
        regional_dfs = [
            self.customers,
            *(s for s in self.summaries if "region_id" in s.columns),
        ]
        customers, *summaries = (
            df.join(region, "region_id", "left_semi") for df in regional_dfs
        )

        def load_table(dim_name: str) -> DataFrame:
            return (
                customers
                if dim_name == DIM_CUSTOMER.name
                else self.dimensions.table(dim_name)
            )

        unchecked = self.unchecked_keys | {"customer_id"}
        return replace(
            self,
            dimensions=Dimensions(load_table),
            unchecked_keys=unchecked,
            summaries=tuple(summaries),
        )

    def summarised(self, *grains: Sequence[str]) -> "Star":
        """Materialize totals at several grains in one pass, for reuse across reports."""
        columns = list(dict.fromkeys(name for grain in grains for name in grain))
        sales = self.sales(*dict.fromkeys([*columns, "price"]))
        grain_label = concat_ws(
            ",", *(when(grouping(name) == 0, name) for name in columns)
        )
        distinct_grains = {
            tuple(name for name in columns if name in grain) for grain in grains
        }
        totals = sales.groupingSets(sorted(map(list, distinct_grains)), *columns).agg(
            grain_label.alias("grain"), units(), revenue()
        )
        totals = materialize(totals, "summaries")
        summaries = tuple(
            totals.where(col("grain") == ",".join(grain)).select(
                *grain, "units", "revenue"
            )
            for grain in sorted(distinct_grains, key=len)
        )
        return replace(self, summaries=summaries)

    def with_orphans(self, *keys: str) -> "Star":
        """Skip foreign key checks on ``keys``, for callers that join those dimensions later."""
        return replace(self, unchecked_keys=self.unchecked_keys - set(keys))

    def sales(self, *columns: str) -> DataFrame:
        """Return one row per sale with columns from any of the five tables, including nulls."""
        return self._described(columns, _GROWING_DIMENSIONS).select(*columns)

    def customer_numbers(self) -> DataFrame:
        """Materialize a surrogate ``customer_no`` per ``customer_id``, regenerated on each call."""
        ids = self.lines.select("customer_id")
        if "customer_id" in self.unchecked_keys:
            ids = self.dimensions.keys(DIM_CUSTOMER)
        id_mapping = ids.distinct().withColumn(
            "customer_no", monotonically_increasing_id()
        )
        return materialize(id_mapping, "customer-numbers")

    def numbered_sales(self, id_mapping: DataFrame, *columns: str) -> DataFrame:
        """Return sale and article columns, with ``customer_numbers`` replacing the long ids."""
        df = lookup(self.lines, id_mapping, "customer_id", key_source=self.key_source)
        df = self._join(df, DIM_ARTICLE, columns, may_be_hot=True)
        return df.select("customer_no", *columns)

    def aggregate(self, by: Sequence[str], *measures: Column) -> DataFrame:
        """Group sales by any columns and compute measures over fact table columns.

        When grouping by the customer or article key, that dimension is joined after the
        aggregation instead of before it.
        """
        deferred_dim = next(
            (table for table in _GROWING_DIMENSIONS if table.key in by), None
        )
        pre_agg_dims = [
            table for table in _GROWING_DIMENSIONS if table is not deferred_dim
        ]
        grain = [
            name
            for name in by
            if deferred_dim is None or name not in _get_attribute_columns(deferred_dim)
        ]
        aggregated = self._described(grain, pre_agg_dims).groupBy(*grain).agg(*measures)
        measure_cols = aggregated.columns[len(grain) :]
        if deferred_dim is not None:
            may_be_hot = "customer_id" in grain and "article_id" in grain
            aggregated = self._join(aggregated, deferred_dim, by, may_be_hot)
        return aggregated.select(*by, *measure_cols)

    def per_customer(self, columns: Sequence[str], agg_fn: Transform) -> DataFrame:
        """Apply ``aggregate_by_key`` to each customer's sales, using any non-customer columns.

        Unknown customers are retained, since the caller is expected to join the customer dimension.
        """

        def enrich(lines: DataFrame) -> DataFrame:
            return self._described(columns, [DIM_ARTICLE], lines).select(
                "customer_id", *columns
            )

        return aggregate_by_key(self.lines, "customer_id", enrich, agg_fn)

    def totals(self, *by: str) -> DataFrame:
        """Return ``units`` and ``revenue`` for each combination of ``by`` values that has sales."""
        for summary in self.summaries:
            if by and set(summary.columns).issuperset(by):
                return summary.groupBy(*by).agg(*rollup_aggs())
        for table in _GROWING_DIMENSIONS:
            if by and _get_attribute_columns(table).issuperset(by):
                key_totals = self.aggregate([table.key, *by], units(), revenue())
                return key_totals.groupBy(*by).agg(*rollup_aggs())
        return self.aggregate(by, units(), revenue())

    def basket_totals(self, *by: str) -> DataFrame:
        """Return ``totals`` by sales channel and any customer or calendar columns.

        If only the customer dimension needs a shuffle join, sales are pre-aggregated per basket.
        """
        customers, articles = map(self.dimensions.keys, _GROWING_DIMENSIONS)
        if fits_broadcast(customers) or not fits_broadcast(articles):
            return self.totals(*by)
        basket_keys = ["customer_id", "date", "sales_channel_id"]
        measures = lit(1).alias("units"), col("price").cast("decimal(18,2)").alias(
            "revenue"
        )
        sales = self._described([], [DIM_ARTICLE]).select(*basket_keys, *measures)
        baskets = self._described(by, [DIM_CUSTOMER], partial_sums(sales, basket_keys))
        return baskets.groupBy(*by).agg(*rollup_aggs())

    def total_units(self) -> DataFrame:
        """Return total ``units`` as one row, pre-aggregating if articles need a shuffle join."""
        if "article_id" in self.unchecked_keys:
            if not fits_broadcast(self.dimensions.keys(DIM_ARTICLE)):
                article_units = self.aggregate(["article_id"], units())
                return article_units.agg(zeroifnull(F.sum("units")).alias("units"))
        return self.sales().agg(units())

    def total_buyers(self) -> DataFrame:
        """Return the exact distinct ``buyers`` count as one row, packing ids for the shuffle."""
        key = DIM_CUSTOMER.key
        buyers = pack_id_columns(self.with_orphans(key).sales(key), key).distinct()
        if key in self.unchecked_keys:
            valid_keys = pack_id_columns(
                self.dimensions.keys(DIM_CUSTOMER), key
            ).distinct()
            buyers = buyers.join(valid_keys, key)
        return buyers.agg(count("*").alias("buyers"))

    def regional_totals(self, *by: str) -> DataFrame:
        """Return ``totals`` by ``region_name`` and ``by``, excluding sales without a region."""
        totals = self.totals("region_id", *by)
        regions = self.regions.toDF("id", "region_name")
        # With plain equality, Spark would infer a filter on the customers that drops few rows and
        # recomputes every customer's region. There are only ten regions to broadcast.
        joined = totals.join(broadcast(regions), col("region_id").eqNullSafe(col("id")))
        return joined.select("region_name", *by, "units", "revenue")

    def _described(
        self,
        columns: Sequence[str],
        dimensions: Sequence[Table],
        lines: DataFrame | None = None,
    ) -> DataFrame:
        df = self.lines if lines is None else lines
        for table in dimensions:
            df = self._join(df, table, columns, may_be_hot=True)
        if "weather_code" in columns:
            # Safe to broadcast: one row per day of the year.
            df = df.join(broadcast(self.dates.select("date", "weather_code")), "date")
        date_parts = [name for name in CALENDAR_PARTS if name in columns]
        return df.select(
            "*", *(CALENDAR_PARTS[n](col("date")).alias(n) for n in date_parts)
        )

    def _join(
        self, df: DataFrame, table: Table, columns: Sequence[str], may_be_hot: bool
    ) -> DataFrame:
        attributes = _get_attribute_columns(table).intersection(columns)
        if attributes:
            dim_cols = sorted(
                {"region_id" if name == "region_name" else name for name in attributes}
            )
            dimension = self.dimensions.table(table.name).select(table.key, *dim_cols)
            how = "inner"
        elif table.key in self.unchecked_keys:
            dimension = self.dimensions.keys(table)
            how = "left_semi"
        else:
            return df
        if may_be_hot:
            df = lookup(df, dimension, table.key, how, self.key_source)
        else:
            df = df.join(
                dimension if attributes else dimension.distinct(), table.key, how
            )
        if "region_name" in attributes:
            # Safe to broadcast: one row for each of the ten regions.
            df = df.join(broadcast(self.regions), "region_id", "left")
        return df


def get_stored_years(store: TableStore) -> list[int]:
    """Return the year of the store's initial load, followed by any years added later."""
    return [store.notes["year"], *store.notes.get("added_years", [])]


def _get_well_formed_sales(transactions: DataFrame, year: int) -> DataFrame:
    return to_sales_rows(transactions.where(is_well_formed(year)))


def _get_attribute_columns(table: Table) -> set[str]:
    """Return the columns that are functionally dependent on a dimension's key."""
    region_cols = {"region_name"} if "region_id" in table.references else set()
    return set(table.columns) - {table.key} | region_cols


Source = Star | str


def open_star(spark: SparkSession, source: Source, year: int | None = None) -> Star:
    """Open one year of a published warehouse or a folder of staged feeds, or pass a star through."""
    if isinstance(source, Star):
        return source
    store = TableStore(spark, source)
    if FACT_SALES.name in store.tables:
        return Star.from_store(store, year)
    return Star.from_feeds(Feeds.in_folder(spark, source))
