"""Hand-calculated results for two synthetic datasets with ties, null labels and zero totals."""

import datetime
from decimal import Decimal

import pytest

from starloom.jobs import JOBS
from tests.shops import make_article, make_customer
from tests.support import assert_same_rows, write_inputs

SWEATER = {"product_code": 20, "product_type_no": 2, "colour_group_code": 7}
MEMBER = {"active": 1.0, "club_member_status": "ACTIVE"}
MASTER_DATA = {
    "stg_articles": [
        make_article(
            1, "Trousers", "Lower", "Solid", "Black", product_code=10, product_type_no=1
        ),
        make_article(2, "Sweater", "Upper", "Stripe", "Blue", **SWEATER),
        *[make_article(3, "Sweater", "Upper", "Solid", "Red", **SWEATER)] * 2,
        make_article(4, "Hat", None, None, "White", product_type_no=2),
        make_article(5, "Sock", "Gifts"),
        make_article(6, "Belt", "Lower"),
    ],
    "stg_customers": [
        make_customer("c1", 30.0, "b", **MEMBER),
        make_customer("c1", 24.0, "b", **MEMBER),
        make_customer("c2", 25.0, "e", active=0.0),
        make_customer("c3", None, "xyz"),
        make_customer("c4", 65.0, "a"),
        make_customer("c5", 20.0, "1"),
    ],
    "stg_weather": [
        ("2019-01-01", 73),
        ("2019-01-01", 71),
        ("2019-06-01", 0),
        ("2019-06-02", None),
        ("2020-01-01", 3),
    ],
}

# Seven valid sales totalling 80.00, then four orphan rows and a transaction with a null price.
YEAR_TRANSACTIONS = [
    *[("2019-01-01", "c1", 1, "10.00", 1)] * 2,
    ("2019-03-01", "c1", 3, "5.00", 2),
    ("2019-06-01", "c3", 2, "30.00", 1),
    ("2019-09-01", "c2", 4, "5.00", 1),
    ("2019-11-04", "c4", 5, "0.00", 9),
    ("2019-12-31", "c2", 2, "20.00", 2),
    ("2020-01-01", "c1", 1, "99.00", 1),
    ("2019-05-05", "c9", 1, "-1.00", 1),
    ("2019-05-05", "c1", 9, "99.00", 1),
    (None, "", None, None, None),
    ("2019-05-06", "c1", 1, None, 1),
]
COHORT_REVENUE = {
    (1, 1): 20,
    (1, 3): 5,
    (6, 6): 30,
    (9, 9): 5,
    (9, 12): 20,
    (11, 11): 0,
}

# Each key is a job name, optionally followed by a SQL predicate selecting the rows to compare.
YEAR_RESULTS = {
    "feed_profile column_name IN ('t_dat', 'price', 'customer_id', 'fashion_news_frequency')": [
        ("stg_transactions", "t_dat", 12, 1, 9, None, None),
        ("stg_transactions", "price", 12, 2, 7, None, None),
        ("stg_transactions", "customer_id", 12, 0, 6, 1, 2),
        ("stg_customers", "customer_id", 6, 0, 5, 0, 2),
        ("stg_customers", "fashion_news_frequency", 6, 6, 0, 0, None),
    ],
    "load_reconciliation": [
        ("2019-01-01", 2, 2, 0, 0, 20, 20),
        ("2019-03-01", 1, 1, 0, 0, 5, 5),
        ("2019-05-01", 3, 0, 2, 1, 98, 0),
        ("2019-06-01", 1, 1, 0, 0, 30, 30),
        ("2019-09-01", 1, 1, 0, 0, 5, 5),
        ("2019-11-01", 1, 1, 0, 0, 0, 0),
        ("2019-12-01", 1, 1, 0, 0, 20, 20),
        ("2020-01-01", 1, 0, 1, 0, 99, 0),
        (None, 1, 0, 1, 0, 0, 0),
    ],
    "orphan_key_report": [
        ("date", "2020-01-01", 1, 99, "2020-01-01", "2020-01-01"),
        ("date", None, 1, 0, None, None),
        ("customer", "c9", 1, -1, "2019-05-05", "2019-05-05"),
        ("customer", "", 1, 0, None, None),
        ("article", "9", 1, 99, "2019-05-05", "2019-05-05"),
        ("article", None, 1, 0, None, None),
    ],
    "repeated_key_report": [
        ("customers", "c1", 2, 2),
        ("articles", "3", 2, 1),
        ("weather", "2019-01-01", 2, 2),
    ],
    "taxonomy_conflicts": [
        ("product_type_name", 2, "Sweater", 2, True),
        ("product_type_name", 2, "Hat", 1, False),
        ("colour_group_name", 7, "Blue", 1, True),
        ("colour_group_name", 7, "Red", 1, False),
    ],
    "weather_gaps": [
        ("2019-01-02", "2019-05-31", 150, 1, 5),
        ("2019-06-02", "2019-12-31", 213, 3, 25),
    ],
    "basket_profile": [
        (1, 1, 2, 35, 17.5, 2),
        (1, 2, 1, 20, 20, 1),
        (2, 1, 2, 25, 12.5, 2),
        (9, 1, 1, 0, 0, 1),
    ],
    "buyer_penetration": [
        (0, "65+", 1, 1, 0, 100, 0),
        (1, "18-24", 2, 1, 1, 50, 25),
        (4, "25-34", 1, 1, 1, 100, 25),
        (None, "UNKNOWN", 1, 1, 0, 100, 30),
    ],
    "cohort_retention buyers > 0 OR cohort_month > 6": [
        *[(*cell, 1, 1, revenue, 100) for cell, revenue in COHORT_REVENUE.items()],
        (9, 10, 1, 0, 0, 0),
        (9, 11, 1, 0, 0, 0),
        (11, 12, 1, 0, 0, 0),
    ],
    "customer_revenue_deciles": [
        (1, 1, 30, 30, 30, 37.5),
        (3, 1, 25, 25, 25, 68.75),
        (6, 1, 25, 25, 25, 100),
        (8, 1, 0, 0, 0, 100),
    ],
    "customer_rfm_scores": [
        ("c1", 306, 2, 25, 1, 3, 2),
        ("c2", 1, 2, 25, 4, 3, 2),
        ("c3", 214, 1, 30, 2, 1, 4),
        ("c4", 58, 1, 0, 3, 1, 1),
    ],
    "customer_summary": [
        ("c1", "18-24", 1, 3, 25, 2, 2, "2019-01-01", "2019-03-01", 59, "Lower"),
        ("c2", "25-34", 4, 2, 25, 2, 2, "2019-09-01", "2019-12-31", 121, "Upper"),
        ("c3", "UNKNOWN", None, 1, 30, 1, 1, "2019-06-01", "2019-06-01", None, "Upper"),
        ("c4", "65+", 0, 1, 0, 1, 1, "2019-11-04", "2019-11-04", None, "Gifts"),
        ("c5", "18-24", 1, 0, 0, 0, 0, None, None, None, None),
    ],
    "daily_sales dayofyear(date) IN (1, 7, 8, 152, 365)": [
        ("2019-01-01", 2, 71, 2, 20, 1, 20, 20),
        ("2019-01-07", 1, None, 0, 0, 0, 20, 20),
        ("2019-01-08", 2, None, 0, 0, 0, 0, 20),
        ("2019-06-01", 6, 0, 1, 30, 1, 30, 55),
        ("2019-12-31", 2, None, 1, 20, 1, 20, 80),
    ],
    "markdown_depth": [
        ("Lower", 1, 2, 20, 0, 0),
        ("Upper", 3, 1, 5, 0, 0),
        ("Upper", 6, 1, 30, 0, 0),
        ("Upper", 12, 1, 20, 1, 10),
        ("Gifts", 11, 1, 0, 0, 0),
        (None, 9, 1, 5, 0, 0),
    ],
    "month_pivot": [
        ("Gotland", "Sock", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0),
        ("Skåne", "Hat", 0, 0, 0, 0, 0, 0, 0, 0, 5, 0, 0, 0, 5),
        ("Skåne", "Sweater", 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 20, 20),
        ("Stockholm", "Sweater", 0, 0, 5, 0, 0, 0, 0, 0, 0, 0, 0, 0, 5),
        ("Stockholm", "Trousers", 20, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 20),
    ],
    "monthly_growth_by_type month <= 3 AND product_type_name >= 'Sweater'": [
        ("Sweater", 1, 0, None, None),
        ("Sweater", 2, 0, 0, None),
        ("Sweater", 3, 5, 5, None),
        ("Trousers", 1, 20, None, None),
        ("Trousers", 2, 0, -20, 0),
        ("Trousers", 3, 0, 0, None),
    ],
    "price_percentiles": [
        ("Hat", 1, 1, 5, 5, 5, 5, 5, 5),
        ("Sock", 9, 1, 0, 0, 0, 0, 0, 0),
        ("Sweater", 1, 1, 30, 30, 30, 30, 30, 30),
        ("Sweater", 2, 2, 5, 5, 5, 20, 20, 20),
        ("Trousers", 1, 2, 10, 10, 10, 10, 10, 10),
    ],
    "revenue_share_by_membership": [
        (1, "ACTIVE", None, 1, 25, 31.25),
        (0, None, None, 1, 25, 31.25),
        (None, None, None, 2, 30, 37.5),
    ],
    "sales_cube rolled_up IN (3, 5, 7) OR season = 'Winter' AND rolled_up IN (0, 6)": [
        (0, 1, "Lower", "Winter", 2, 20, 1),
        (0, 4, "Upper", "Winter", 1, 20, 1),
        (3, 0, None, None, 1, 0, 1),
        (3, 1, None, None, 3, 25, 1),
        (3, 4, None, None, 2, 25, 1),
        (3, None, None, None, 1, 30, 1),
        (5, None, "Gifts", None, 1, 0, 1),
        (5, None, "Lower", None, 2, 20, 1),
        (5, None, "Upper", None, 3, 55, 3),
        (5, None, None, None, 1, 5, 1),
        (6, None, None, "Winter", 3, 40, 2),
        (7, None, None, None, 7, 80, 4),
    ],
    "sales_wide_export article_id = 2": [
        (
            "2019-06-01",
            "c3",
            2,
            1,
            30,
            6,
            22,
            6,
            "Summer",
            0,
            "UNKNOWN",
            None,
            None,
            None,
        )
        + ("Sweater", "Upper", "Stripe", "Blue"),
        (
            "2019-12-31",
            "c2",
            2,
            2,
            20,
            2,
            1,
            12,
            "Winter",
            None,
            "25-34",
            0,
            None,
            "Skåne",
        )
        + ("Sweater", "Upper", "Stripe", "Blue"),
    ],
    "taxonomy_rollup": [
        (0, None, None, None, 5, 7, 80, None),
        (1, "Gifts", None, None, 1, 1, 0, 0),
        (2, "Gifts", "Sock", None, 1, 1, 0, None),
        (3, "Gifts", "Sock", None, 1, 1, 0, None),
        (1, "Lower", None, None, 1, 2, 20, 25),
        (2, "Lower", "Trousers", None, 1, 2, 20, 100),
        (3, "Lower", "Trousers", 10, 1, 2, 20, 100),
        (1, "Upper", None, None, 2, 3, 55, 68.75),
        (2, "Upper", "Sweater", None, 2, 3, 55, 100),
        (3, "Upper", "Sweater", 20, 2, 3, 55, 100),
        (1, None, None, None, 1, 1, 5, 6.25),
        (2, None, "Hat", None, 1, 1, 5, 100),
        (3, None, "Hat", None, 1, 1, 5, 100),
    ],
    "unsold_articles": [
        (1, "Lower", "dormant", 2, 20, "2019-01-01"),
        (3, "Upper", "dormant", 1, 5, "2019-03-01"),
        (4, None, "dormant", 1, 5, "2019-09-01"),
        (6, "Lower", "never_sold", 0, 0, None),
    ],
    "weather_lift_by_group": [
        ("Gifts", None, 363, 1, 0, 365 / 363),
        ("Lower", 71, 1, 2, 20, 365),
        ("Upper", 0, 1, 1, 30, 365 / 3),
        ("Upper", None, 363, 2, 25, 2 / 363 * 365 / 3),
        (None, None, 363, 1, 5, 365 / 363),
    ],
    "weekday_channel_sales": [
        (1, 2, 2, 20, 10, 36.36),
        (1, 6, 1, 30, 30, 54.55),
        (1, 7, 1, 5, 5, 9.09),
        (2, 2, 1, 20, 20, 80),
        (2, 5, 1, 5, 5, 20),
        (9, 1, 1, 0, 0, None),
    ],
}

# Halving the sweater's price quadruples units sold. The last six transactions are orphan rows.
PROMOTION_DATASET = {
    "stg_transactions": [
        ("2019-01-07", "c1", 2, "20.00", 1),
        *[("2019-01-14", "c1", 2, "10.00", 1)] * 4,
        *[("2019-01-21", "c5", 2, "10.00", 1)] * 4,
        ("2019-01-21", "c5", 3, "40.00", 1),
        ("2019-01-07", "c1", 4, "10.00", 1),
        ("2019-01-14", "c1", 4, "10.00", 1),
        ("2019-12-30", "c4", 5, "0.00", 1),
        *[("2019-05-05", "c9", 1, "1.00", 1)] * 2,
        ("2019-05-05", "c1", 9, "2.00", 1),
        ("2019-05-05", "c9", 9, "0.00", 1),
        ("2019-05-05", "C9", 9, "4.00", 1),
        ("2019-05-05", "c9", 1, "-5.00", 1),
    ],
    "customer_updates": [
        make_customer("c9") | {"update_id": 1, "sent_at": "2020-01-02"}
    ]
    * 2,
    "article_updates": [make_article(9), make_article(9, "Cap"), make_article(1)],
    "late_transactions": [
        *[(1, "2020-01-08 23:59", "2020-01-01", "c1", 1, "1.00", 1)] * 2,
        (2, "2020-01-08 00:00", "2020-01-08", "c1", 1, "-3.00", 1),
        (3, "2020-01-08 00:00", "2019-12-31", "c1", 1, "4.00", 1),
        (4, "2020-01-08 23:59", "2020-01-09", "c1", 1, "5.00", 1),
        (5, "2020-01-09 12:00", None, None, None, None, None),
    ],
}
PROMOTION_RESULTS = {
    "price_elasticity": [("Upper", 2, -2, 0), (None, 1, None, None)],
    "underpriced_volume_articles": [(2, "Upper", 9, 100, 11.11, 14)],
    "top_customers_per_region": [
        ("Gotland", 1, "c4", 1, 0, None),
        ("Stockholm", 1, "c1", 7, 80, 50),
        ("Stockholm", 2, "c5", 5, 80, 50),
    ],
    "top_articles_per_region_week": [
        ("Gotland", 1, 1, 5, 1, 0),
        ("Stockholm", 2, 1, 2, 1, 20),
        ("Stockholm", 2, 2, 4, 1, 10),
        ("Stockholm", 3, 1, 2, 4, 40),
        ("Stockholm", 3, 2, 4, 1, 10),
        ("Stockholm", 4, 1, 2, 4, 40),
        ("Stockholm", 4, 2, 3, 1, 40),
    ],
    "recover_orphan_sales": [
        *[("2019-05-05", "c9", 1, 1, 1, "customer")] * 2,
        ("2019-05-05", "c1", 9, 2, 1, "article"),
        ("2019-05-05", "c9", 9, 0, 1, "both"),
    ],
    "stream_late_sales_once": [
        ("2020-01-08", "on_time", 2, -2),
        ("2020-01-08", "late", 1, 4),
        ("2020-01-08", "early", 1, 5),
        ("2020-01-09", "undated", 1, 0),
    ],
}


@pytest.fixture(scope="module")
def year_shop(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("year"),
        **MASTER_DATA,
        stg_transactions=YEAR_TRANSACTIONS
    )


@pytest.fixture(scope="module")
def promotion_shop(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("promotion"), **MASTER_DATA, **PROMOTION_DATASET
    )


def normalize_rows(rows) -> list[tuple]:
    """Convert dates to strings and all numeric values to Decimals rounded to nine places."""

    def normalize_value(value):
        if isinstance(value, int | float | Decimal):
            return round(Decimal(value), 9)
        return str(value) if isinstance(value, datetime.date) else value

    return [tuple(map(normalize_value, row)) for row in rows]


@pytest.mark.parametrize(
    "case", YEAR_RESULTS | PROMOTION_RESULTS, ids=lambda case: case.split()[0]
)
def test_job_matches_hand_calculated_result(spark, year_shop, promotion_shop, case):
    job_name, _, condition = case.partition(" ")
    result_df = JOBS[job_name](
        spark, year_shop if case in YEAR_RESULTS else promotion_shop
    )
    expected = (YEAR_RESULTS | PROMOTION_RESULTS)[case]
    assert_same_rows(
        normalize_rows(result_df.where(condition or "true").collect()),
        normalize_rows(expected),
    )


def test_lifetime_value_is_aggregated_by_customer_segment(spark, promotion_shop):
    buyers = JOBS["customer_lifetime_value"](spark, promotion_shop).collect()
    lifetime_values = {row.customer_id: row.lifetime_value for row in buyers}
    segments_df = JOBS["segment_future_worth"](spark, promotion_shop).drop(
        "worth_per_buyer"
    )
    # The two January buyers churned long ago, so the new customer's segment ranks first.
    assert normalize_rows(segments_df.collect()) == [
        (0, "65+", 1, 0, lifetime_values["c4"]),
        (1, "18-24", 2, 160, lifetime_values["c1"] + lifetime_values["c5"]),
    ]
