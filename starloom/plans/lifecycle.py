"""Warehouse persistence across sessions: built by separate jobs, then queried by table name."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.packed_ids import pack_id_sql
from starloom.plans import catch_up, table_loads
from starloom.plans.full_load import load_warehouse
from starloom.plans.scripts import run_script
from starloom.plans.warehouse import Warehouse
from starloom.reports.segments import customer_base
from starloom.scratch import create_scratch_folder
from starloom.sources.feeds import Feeds

# Each job reads only its own feed and the output of earlier jobs, so each can run separately.
TABLE_LOAD_JOBS = (
    table_loads.load_dim_region,
    table_loads.load_dim_article,
    table_loads.load_dim_customer,
    table_loads.load_dim_date,
    table_loads.load_fact_sales,
    catch_up.article_insert_if_absent,
    catch_up.customer_upsert,
    catch_up.fact_append_late_sales,
)

INVENTORY_SCRIPT = """
-- What was delivered, and what became of it; amounts only where rows have prices.
SELECT 'table' AS kind, name, row_count, CAST(amount AS DECIMAL(20, 2)) AS amount
FROM (
    SELECT 'stg_transactions', count(*), coalesce(sum(price), 0) FROM stg_transactions
    UNION ALL SELECT 'stg_customers', count(*), NULL FROM stg_customers
    UNION ALL SELECT 'stg_articles', count(*), NULL FROM stg_articles
    UNION ALL SELECT 'stg_weather', count(*), NULL FROM stg_weather
    UNION ALL SELECT 'dim_region', count(*), NULL FROM dim_region
    UNION ALL SELECT 'dim_article', count(*), NULL FROM dim_article
    UNION ALL SELECT 'dim_customer', count(*), NULL FROM dim_customer
    UNION ALL SELECT 'dim_date', count(*), NULL FROM dim_date
    UNION ALL SELECT 'fact_sales', count(*), coalesce(sum(price), 0) FROM fact_sales
) AS sizes(name, row_count, amount);

/* Sales by region, summed per customer first so that a walk-in account joins as one row. */
SELECT 'region' AS kind, region_name AS name, sum(units) AS row_count,
    CAST(sum(revenue) AS DECIMAL(20, 2)) AS amount
FROM (
    SELECT {packed_id} AS buyer, count(*) AS units, sum(price) AS revenue
    FROM {namespace}.fact_sales GROUP BY buyer
)
JOIN (SELECT {packed_id} AS buyer, region_id FROM {namespace}.dim_customer) USING (buyer)
JOIN {namespace}.dim_region USING (region_id)
GROUP BY region_name;
"""


def warehouse_step_by_step(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Run the table loads and updates in order on one target, and report its customer base."""
    target = target or create_scratch_folder(spark, "warehouse")
    for job in TABLE_LOAD_JOBS:
        job(spark, folder, target)
    return customer_base(spark, target)


def warehouse_sql_by_name(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Load star and staging tables, attach them in a new session, and summarize them with SQL."""
    warehouse = Warehouse(spark, location=target)
    load_warehouse(Feeds.in_folder(spark, folder), warehouse, stage=True)
    new_session = spark.newSession()
    namespace = f"attached_{uuid.uuid4().hex[:12]}"
    Warehouse.attach(new_session, namespace, warehouse.location)
    script = INVENTORY_SCRIPT.format(
        namespace=namespace, packed_id=pack_id_sql("customer_id")
    )
    table_totals, region_totals = run_script(new_session, script)
    return table_totals.unionByName(region_totals)
