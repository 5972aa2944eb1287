"""Test the standard reports against hand-computed results and check their query plans."""

import re
from decimal import Decimal
from functools import partial

import pytest

from starloom.plans.full_load import load_warehouse
from starloom.plans.warehouse import Warehouse
from starloom.reports import cubes, exports, portfolio, sales, segments
from starloom.sources.feeds import Feeds
from starloom.sources.store import TableStore
from starloom.star import Star
from tests import shops
from tests.support import assert_same_rows, day, get_query_plan, rows_of, write_inputs

EXPECTED = {
    sales.season_pivot: [
        ("Skåne", "Hat", 0, 0, 0, 5, 5),
        ("Skåne", "Sweater", 20, 0, 0, 0, 20),
        ("Stockholm", "Sweater", 0, 5, 0, 0, 5),
        ("Stockholm", "Trousers", 20, 0, 0, 0, 20),
    ],
    sales.purchasing_customers: [(3,)],
    sales.units_sold: [(6,)],
    sales.sales_by_appearance: [("Stripe", 50), ("Solid", 25), (None, 5)],
    sales.sales_by_region_type_season: [
        ("Skåne", "Hat", "Autumn", 5),
        ("Skåne", "Sweater", "Winter", 20),
        ("Stockholm", "Sweater", "Spring", 5),
        ("Stockholm", "Trousers", "Winter", 20),
    ],
    sales.region_monthly_sales: [("Lower", 1, 20), ("Upper", 3, 5)],
    sales.top_colour_per_season: [
        ("Autumn", "White", 5),
        ("Spring", "Red", 5),
        ("Summer", "Blue", 30),
        ("Winter", "Black", 20),
    ],
    segments.revenue_share_by_age: [
        ("UNKNOWN", 30, 37.5),
        ("18-24", 25, 31.25),
        ("25-34", 25, 31.25),
    ],
    segments.revenue_share_by_region: [("Skåne", 25, 50), ("Stockholm", 25, 50)],
    segments.top_groups_by_age: [
        ("18-24", "Lower", 20),
        ("18-24", "Upper", 5),
        ("25-34", "Upper", 20),
        ("25-34", None, 5),
        ("UNKNOWN", "Upper", 30),
    ],
    portfolio.portfolio_leaders: [
        ("Upper", 55, 68.75),
        ("Lower", 20, 25),
        (None, 5, 6.25),
    ],
    portfolio.high_volume_low_price: [],
    portfolio.top_groups_by_region: [
        ("Skåne", "Upper", 20),
        ("Skåne", None, 5),
        ("Stockholm", "Lower", 20),
        ("Stockholm", "Upper", 5),
    ],
}


@pytest.fixture(scope="module")
def warehouse(spark, tiny_shop):
    published_warehouse = Warehouse(spark)
    load_warehouse(Feeds.in_folder(spark, tiny_shop), published_warehouse)
    return published_warehouse


@pytest.mark.parametrize("report", exports.REPORT_PACK)
def test_standard_report_on_published_warehouse(spark, warehouse, report):
    result_df = report(spark, warehouse.location)
    assert not re.search("Python|Cartesian|NestedLoop", get_query_plan(result_df))
    assert rows_of(result_df) == EXPECTED[report]


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (partial(portfolio.portfolio_leaders, n=1), [("Upper", 55, 68.75)]),
        (
            partial(portfolio.high_volume_low_price, min_units=1),
            [("Lower", 2, 20, 10), ("Upper", 3, 55, Decimal("18.33"))],
        ),
        (
            partial(sales.region_monthly_sales, region="Skåne"),
            [(None, 9, 5), ("Upper", 12, 20)],
        ),
        (partial(sales.units_sold, year=2018), [(0,)]),
        (
            partial(
                sales.region_type_pivot,
                axis="weather_code",
                headings={71: "a", None: "b"},
            ),
            [
                ("Skåne", "Hat", 0, 5, 5),
                ("Skåne", "Sweater", 0, 20, 20),
                ("Stockholm", "Sweater", 0, 5, 5),
                ("Stockholm", "Trousers", 20, 0, 20),
            ],
        ),
    ],
)
def test_report_parameters(spark, warehouse, report, expected):
    assert rows_of(report(spark, warehouse.star())) == expected


def test_report_pack_stores_all_reports_including_empty_ones(
    spark, tiny_shop, tmp_path
):
    control_totals_df = exports.publish_report_pack(
        spark, tiny_shop, target=str(tmp_path)
    )
    totals = [50, 3, 6, 80, 50, 25, 60, 80, 50, 80, 80, 0, 50]
    expected = [
        (r.__name__, len(EXPECTED[r]), t) for r, t in zip(EXPECTED, totals, strict=True)
    ]
    assert_same_rows(rows_of(control_totals_df), expected)
    store = TableStore(spark, str(tmp_path))
    assert store.read("high_volume_low_price").columns[-1] == "avg_price"
    for report, rows in EXPECTED.items():
        assert_same_rows(rows_of(store.read(report.__name__)), rows)


def test_summaries_avoid_fact_scan_unless_sales_are_filtered(spark, warehouse):
    star = warehouse.star().summarised(*exports.PACK_GRAINS)
    fact_scan_reports = [
        r for r in exports.REPORT_PACK if "fact_sales" in get_query_plan(r(spark, star))
    ]
    assert fact_scan_reports == [sales.purchasing_customers, sales.units_sold]
    assert rows_of(star.in_months([1, 12]).totals("season")) == [("Winter", 3, 40)]


def test_revenue_can_be_grouped_by_any_star_attribute(spark, warehouse):
    slices_df = cubes.revenue_by_every_attribute(
        spark, warehouse.star(), ["age", "quantity"]
    )
    age_rows = [("24", 3, 25, 31.25), ("25", 2, 25, 31.25), (None, 1, 30, 37.5)]
    expected = [("age", *row) for row in age_rows]
    assert_same_rows(rows_of(slices_df), [*expected, ("quantity", "1", 6, 80, 100)])
    with pytest.raises(ValueError, match="shoe_size"):
        cubes.revenue_by_every_attribute(spark, warehouse.star(), ["shoe_size"])


def test_shares_are_null_when_revenue_is_zero(spark, tmp_path):
    dataset = shops.TINY_DATASET | {
        "stg_transactions": [("2019-01-01", "c1", 1, "0.00", 1)]
    }
    folder = write_inputs(tmp_path, **dataset)
    assert rows_of(segments.revenue_share_by_age(spark, folder)) == [("18-24", 0, None)]
    assert segments.age_group_affinity(spark, folder).first() == (
        "18-24",
        "Lower",
        0,
        None,
        None,
    )
    assert rows_of(portfolio.article_abc_classes(spark, folder)) == [(1, 0, 1, 0, "C")]


def test_star_supports_non_default_year(spark, tiny_shop):
    star = Star.from_feeds(Feeds.in_folder(spark, tiny_shop), year=2020)
    assert sales.units_sold(spark, star).first().asDict() == {
        "articles_sold_units_2020": 1
    }
    assert star.dates.count() == 366


def test_unused_tables_and_columns_are_pruned(spark, warehouse, tiny_shop):
    published_plan = get_query_plan(sales.sales_by_appearance(spark, warehouse.star()))
    assert "dim_customer" not in published_plan and "dim_date" not in published_plan
    assert "ReadSchema: struct<article_id:bigint,price:decimal(10,2)>" in published_plan
    staged_plan = get_query_plan(sales.sales_by_appearance(spark, tiny_shop))
    assert "detail_desc" not in staged_plan and "postal_code" not in staged_plan
    assert "GreaterThanOrEqual(t_dat,2019-01-01)" in staged_plan


def test_customer_region_is_derived_once(spark, tiny_shop):
    assert get_query_plan(sales.season_pivot(spark, tiny_shop)).count("XDigit") == 1


def test_fact_table_is_never_broadcast(spark, tiny_shop):
    assert "BuildLeft" not in get_query_plan(sales.season_pivot(spark, tiny_shop))


def test_date_range_prunes_month_partitions(warehouse):
    spring_df = (
        warehouse.star().between(day("2019-02-28"), day("2019-06-01")).sales("date")
    )
    assert re.search(
        r"PartitionFilters: \[sale_month#\d+ IN \(2,3,4,5\)\]",
        get_query_plan(spring_df),
    )
    assert rows_of(spring_df) == [(day("2019-03-01"),)]


def test_week_pivot_assigns_last_days_of_december_to_week_one(spark, warehouse):
    pivot_df = sales.week_pivot(spark, warehouse.star())
    assert len(pivot_df.columns) == 2 + 52 + 1
    nonzero = [
        {k: v for k, v in row.asDict().items() if "_w" in k and v}
        for row in pivot_df.collect()
    ]
    assert nonzero == [
        {"sales_w35": 5},
        {"sales_w01": 20},
        {"sales_w09": 5},
        {"sales_w01": 20},
    ]
