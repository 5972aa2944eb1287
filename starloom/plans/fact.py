"""Validate staged transactions, build the sales fact table and partition it for storage."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, nvl2, when

from starloom.functions.calendar import in_year, month_number
from starloom.functions.packed_ids import pack_id_columns, unpack_id_columns
from starloom.operators.joins import KeySource, with_exists_flag
from starloom.operators.keyed import conform_to_schema, with_serial_key
from starloom.plans.dimensions import has_customer_id
from starloom.schemas import FACT_SALES
from starloom.scratch import materialize

SALE_MONTH = "sale_month"
# Skewed customer and article keys, detected once at load time and reused by all later joins.
HOT_KEYS = "fact_hot_keys"
SALE_COLUMNS = ["date", "customer_id", "article_id", "sales_channel_id", "price"]

# An orphan has no matching row in some dimension. All other rejected rows have an invalid value.
ORPHAN_REASONS = (
    "date_missing",
    "date_outside",
    "customer_missing",
    "customer_unknown",
    "article_missing",
    "article_unknown",
)


@functools.cache
def is_well_formed(year: int) -> Column:
    """Return the validity checks that need no dimension lookup. All support predicate pushdown."""
    return (
        in_year(col("t_dat"), year)
        & has_customer_id()
        & isnotnull("article_id")
        & (col("price") >= 0)
        & isnotnull("sales_channel_id")
    )


def is_orphan() -> Column:
    """Return whether a transaction was rejected as an orphan, or null for a valid sale."""
    return col("reason").isin(*ORPHAN_REASONS)


def build_sales_key_source(
    transactions: DataFrame, scope: Sequence[str] = (), known: DataFrame | None = None
) -> KeySource:
    return KeySource(transactions, *scope, "customer_id", "article_id", known=known)


def validate_transactions(
    transactions: DataFrame,
    customers: DataFrame,
    articles: DataFrame,
    year: int,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add a ``reason`` column with the first failed check, or null for a valid sale.

    Only the ids of ``customers`` and ``articles`` are used, so they may be dimensions or feeds.
    ``transactions`` may be evaluated several times and must be deterministic.
    """
    flagged = transactions
    key_source = build_sales_key_source(transactions, scope)
    for entity, master in (("customer", customers), ("article", articles)):
        join_keys = [*scope, f"{entity}_id"]
        flagged = with_exists_flag(
            flagged, master, join_keys, f"{entity}_known", key_source
        )
    reason = (
        when(isnull("t_dat"), "date_missing")
        .when(~in_year(col("t_dat"), year), "date_outside")
        .when(~has_customer_id(), "customer_missing")
        .when(~col("customer_known"), "customer_unknown")
        .when(isnull("article_id"), "article_missing")
        .when(~col("article_known"), "article_unknown")
        .when(isnull("price"), "price_missing")
        .when(col("price") < 0, "price_negative")
        .when(isnull("sales_channel_id"), "channel_missing")
    )
    return flagged.select(*transactions.columns, reason.alias("reason"))


def split_sales_and_rejects(
    validated: DataFrame, stored: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Split validated transactions into sales and rejected rows.

    If ``stored`` is true, validation runs once and the outputs are materialized in separate
    partitions, as surrogate key generation requires. Callers that only write each output once can
    disable this to avoid copying all rows.
    """
    df = validated.withColumn("verdict", nvl2("reason", lit("rejected"), lit("sale")))
    if stored:
        df = materialize(df, "screened", partition_by=("verdict",))
    is_sale = col("verdict") == "sale"
    return df.where(is_sale).drop("verdict", "reason"), df.where(~is_sale).drop(
        "verdict"
    )


def to_sales_rows(transactions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert transactions to fact rows with a quantity of 1 and no surrogate key."""
    quantity = lit(FACT_SALES.defaults["quantity"]).alias("quantity")
    return transactions.withColumnRenamed("t_dat", "date").select(
        *keep, *SALE_COLUMNS, quantity
    )


def build_fact_sales(
    sales: DataFrame, last_id: int = 0, scope: Sequence[str] = ()
) -> DataFrame:
    """Build fact rows from ``split_sales_and_rejects`` sales, assigning ids after ``last_id``."""
    with_ids = with_serial_key(sales, "fact_id", last_id, scope)
    return conform_to_schema(
        with_ids.withColumnRenamed("t_dat", "date"), FACT_SALES, scope
    )


def partition_by_month(sales: DataFrame) -> DataFrame:
    """Rebalance rows by ``SALE_MONTH`` for writing as evenly sized files sorted by date.

    Date range queries can then skip other months through partition pruning and other days through
    Parquet statistics. Adaptive query execution splits a large month across tasks as needed.
    """
    packed = pack_id_columns(sales, "customer_id").withColumn(
        SALE_MONTH, month_number(col("date"))
    )
    rebalanced = packed.hint("rebalance", SALE_MONTH).sortWithinPartitions(
        SALE_MONTH, "date"
    )
    return unpack_id_columns(rebalanced, "customer_id")
