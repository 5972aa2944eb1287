"""Test sketch-based reports against exact counts."""

import datetime
import math

import pandas as pd
import pytest

from starloom.reports import estimates
from starloom.sources.store import TableStore
from tests.support import (
    assert_same_rows,
    query_star,
    rows_of,
    sales_frame,
    sample_folder,
)


@pytest.fixture(scope="module", params=["messy", "sf0.1"])
def folder(request, messy_shop) -> str:
    return messy_shop if request.param == "messy" else sample_folder(request.param)


def assert_close_counts(actual: dict, exact: dict) -> None:
    """Assert that units match exactly and buyer estimates are within tolerance.

    Both arguments map a grouping key to ``(units, buyers)``.
    """
    assert {key: units for key, (units, _) in actual.items()} == {
        key: units for key, (units, _) in exact.items()
    }
    errors = [
        (abs(actual[key][1] - buyers), buyers) for key, (_, buyers) in exact.items()
    ]
    assert all(error <= max(0.15 * buyers, 4) for error, buyers in errors)
    assert sum(
        error <= max(0.05 * buyers, 2) for error, buyers in errors
    ) >= 0.99 * len(errors)


def test_buyer_cube_is_built_from_stored_sketches(spark, folder, tmp_path):
    cube = rows_of(estimates.approx_buyers_cube(spark, folder, str(tmp_path)))
    group_cols = ", ".join(estimates.BUYER_SKETCH_GRAIN)
    count_exprs = "count(*), count(DISTINCT customer_id)"
    statement = f"SELECT grouping({group_cols}), {group_cols}, {count_exprs} FROM sales GROUP BY CUBE ({group_cols})"
    _, exact = query_star(folder, statement)
    assert_close_counts(
        {row[:4]: row[4:] for row in cube}, {row[:4]: row[4:] for row in exact}
    )

    sketches_df = TableStore(spark, str(tmp_path)).read("buyer_sketches")
    assert sketches_df.selectExpr("max(length(buyer_sketch))").first()[0] < 9_000
    rebuilt_df = estimates.build_cube_from_sketches(sketches_df).drop("approx_buyers")
    assert_same_rows(rows_of(rebuilt_df), [row[:-1] for row in cube])


def test_rolling_buyers(spark, folder):
    exact = {}
    for region, sales in sales_frame(folder).groupby("region_name"):
        buyers = sales.groupby("date")["customer_id"].agg(list)
        for end in pd.date_range("2019-01-01", "2019-12-31"):
            window = buyers.loc[end - datetime.timedelta(days=27) : end]
            exact[region, end.date()] = sum(map(len, window)), len(set().union(*window))
    actual = rows_of(estimates.approx_rolling_buyers(spark, folder))
    assert_close_counts({row[:2]: row[2:] for row in actual}, exact)


def test_basket_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    basket_cols = ["month", "sales_channel_id", "customer_id", "date"]
    basket_totals = sales_frame(folder).groupby(basket_cols)["cents"].sum()
    rows = estimates.approx_basket_quantiles(spark, folder).collect()
    assert sum(row.baskets for row in rows) == len(basket_totals)
    for row in rows:
        cents = basket_totals[row.month, row.sales_channel_id].to_numpy()
        assert row.baskets == len(cents) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            value = int(estimate * 100)
            min_rank = (cents < value).sum() + 1
            max_rank = (cents <= value).sum()
            assert min_rank <= max_rank
            assert min_rank <= math.ceil((quantile + 0.005) * len(cents))
            assert max_rank >= math.floor((quantile - 0.005) * len(cents))


def test_best_sellers(spark, folder):
    units_sold = sales_frame(folder).groupby(["month", "article_id"]).size()
    month_units = units_sold.groupby("month").transform("sum")
    rows = estimates.approx_best_sellers(spark, folder).collect()
    reported = {(row.month, row.article_id): row for row in rows}
    assert set(units_sold.index[units_sold >= 0.005 * month_units]) <= reported.keys()
    assert reported.keys() <= set(units_sold.index[units_sold >= 0.004 * month_units])
    for key, row in reported.items():
        assert row.month_units == month_units[key]
        assert abs(row.approx_units - units_sold[key]) <= 0.001 * row.month_units
