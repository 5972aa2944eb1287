"""Strict feed validation: any row that a lenient load would repair or quarantine is a violation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from starloom.functions.calendar import in_year
from starloom.functions.cleaning import lenient_int, clean_age
from starloom.operators.constraints import check_unique, count_violations
from starloom.operators.joins import union_all
from starloom.plans.dimensions import has_customer_id
from starloom.plans.fact import is_orphan, validate_transactions
from starloom.schemas import DIM_ARTICLE, DIM_CUSTOMER, DIM_DATE, FACT_SALES
from starloom.sources.feeds import Feeds


def _is_out_of_range(raw: Column, cleaned: Column) -> Column:
    """Flag finite values nulled by cleaning. NaN and infinities count as missing, not invalid."""
    return (F.abs(raw) < float("inf")) & cleaned.isNull()


def count_feed_violations(feeds: Feeds, year: int) -> DataFrame:
    """Count the violations of each star schema constraint in the feeds.

    Duplicate articles, duplicate transactions and orphan rows are expected and are not violations.
    """
    customers = feeds.customers
    articles = feeds.articles
    fn = col("fn")
    active = col("active")
    age = col("age")
    customer_rules = {
        "id_null": ~has_customer_id(),
        "age_out_of_range": _is_out_of_range(age, clean_age(age)),
        "flag_out_of_range": _is_out_of_range(fn, lenient_int(fn, "smallint"))
        | _is_out_of_range(active, lenient_int(active, "smallint")),
    }
    sale_rules = {
        "price_null": isnull("price"),
        "price_negative": col("price") < 0,
        "channel_null": isnull("sales_channel_id"),
    }
    customers_with_id = customers.where(has_customer_id())
    weather_in_year = feeds.weather.where(in_year(col("day"), year))
    validated = validate_transactions(feeds.transactions, customers, articles, year)
    return union_all(
        [
            count_violations(
                articles, DIM_ARTICLE.name, {"id_null": isnull("article_id")}
            ),
            count_violations(customers, DIM_CUSTOMER.name, customer_rules),
            check_unique(
                customers_with_id, DIM_CUSTOMER.name, ["customer_id"], "id_repeated"
            ),
            check_unique(weather_in_year, DIM_DATE.name, ["day"], "day_repeated"),
            count_violations(
                validated.where(~is_orphan()), FACT_SALES.name, sale_rules
            ),
        ]
    )
