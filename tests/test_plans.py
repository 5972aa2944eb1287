"""Test how often the fact table is scanned and shuffled when no dimension can be broadcast."""

import pytest
from pyspark.sql import functions as F

from starloom.operators.constraints import check_tables
from starloom.operators.joins import ROWS_PER_SHARD, KeySource
from starloom.plans.fact import HOT_KEYS
from starloom.plans.full_load import load_warehouse
from starloom.plans.warehouse import Warehouse
from starloom.reports import sales
from starloom.schemas import STAR_TABLES
from starloom.sources.feeds import Feeds
from tests.support import get_query_plan, rows_of


def get_optimized_plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.fixture(scope="module")
def skewed(spark, tiny_shop) -> Warehouse:
    """Build a warehouse where one customer has 3 * ROWS_PER_SHARD sales across four articles."""
    transactions_df = spark.range(3 * ROWS_PER_SHARD).selectExpr(
        "DATE '2019-07-01' AS t_dat",
        "'c1' AS customer_id",
        "id % 4 + 1 AS article_id",
        "CAST(1 AS DECIMAL(10, 2)) AS price",
        "1S AS sales_channel_id",
    )
    warehouse = Warehouse(spark)
    feeds = Feeds.in_folder(spark, tiny_shop).replacing(transactions=transactions_df)
    load_warehouse(feeds, warehouse)
    return warehouse


def test_constraint_checks_scan_fact_table_twice(skewed):
    assert (
        get_optimized_plan(check_tables(STAR_TABLES, skewed.read)).count(
            "Relation [fact_id"
        )
        == 2
    )


def test_published_star_salts_joins_without_sampling(
    spark, skewed, no_broadcast, monkeypatch
):
    assert rows_of(skewed.read(HOT_KEYS).drop("count")) == [("c1", None)]
    monkeypatch.delattr(KeySource, "_sample")
    report_df = sales.season_pivot(spark, skewed.location)
    assert "_salt" in get_query_plan(report_df)
    assert report_df.agg(F.sum("total_sales")).first()[0] == 3 * ROWS_PER_SHARD


def test_joins_without_hot_keys_are_not_salted(spark, tiny_shop, no_broadcast):
    assert "_salt" not in get_query_plan(sales.season_pivot(spark, tiny_shop))


def test_units_are_aggregated_by_article_before_second_join(
    spark, tiny_shop, no_broadcast
):
    report_df = sales.units_sold(spark, tiny_shop)
    _, between_joins, _ = get_optimized_plan(report_df).split("Join ")
    assert "Aggregate [article_id" in between_joins
    assert rows_of(report_df) == [(6,)]
