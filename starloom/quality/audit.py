"""Report primary key, check and foreign key violations without rejecting any rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from starloom.functions.calendar import year_start
from starloom.functions.cleaning import age_range, hex_bucket, lenient_int, clean_age
from starloom.operators.constraints import check_tables
from starloom.plans import dimensions
from starloom.plans.fact import to_sales_rows
from starloom.schemas import (
    DEFAULT_YEAR,
    DIM_ARTICLE,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_REGION,
    FACT_SALES,
    REGIONS,
    STAR_TABLES,
)
from starloom.sources.feeds import Feeds
from starloom.sources.store import TableStore


def warehouse_constraint_report(
    spark: SparkSession, source: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Count the rows that violate each primary key, check and foreign key constraint.

    A published warehouse is audited as stored, for example after single-table loads or manual
    fixes. A folder of staged feeds is audited as if every row were loaded and none rejected.
    """
    store = TableStore(spark, source)
    if FACT_SALES.name in store.tables:
        return check_tables(STAR_TABLES, store.read)
    return check_tables(
        STAR_TABLES, _build_unvalidated_tables(Feeds.in_folder(spark, source), year).get
    )


def _build_unvalidated_tables(feeds: Feeds, year: int) -> dict[str, DataFrame]:
    spark = feeds.weather.sparkSession
    date_spine = dimensions.build_date_spine(
        spark, year_start(year), year_start(year + 1)
    )
    derived_cols = {
        "age": lenient_int(col("age"), "int"),
        "age_range": age_range(clean_age(col("age"))),
        "region_id": hex_bucket(col("postal_code"), len(REGIONS)),
    }
    sales = to_sales_rows(feeds.transactions)
    return {
        DIM_REGION.name: dimensions.build_dim_region(spark),
        DIM_DATE.name: dimensions.add_date_attributes(
            date_spine, feeds.weather.toDF("date", "weather_code")
        ),
        DIM_CUSTOMER.name: feeds.customers.withColumns(derived_cols),
        DIM_ARTICLE.name: feeds.articles,
        FACT_SALES.name: sales.withColumn("fact_id", monotonically_increasing_id()),
    }
