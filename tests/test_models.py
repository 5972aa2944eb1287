"""Test models against brute-force references or holdout data, and check for data leakage."""

import datetime
import itertools
import shutil

import numpy as np
import pandas as pd
import pytest

from starloom.models import (
    ages,
    assortment,
    classification,
    demand,
    lifetime_value,
    segmentation,
)
from starloom.models.recommendations import article_recommendations
from tests import shops
from tests.support import (
    INPUT_TABLES,
    assert_same_rows,
    day,
    query_star,
    read_input,
    rows_of,
    sales_frame,
    sample_folder,
    write_inputs,
    write_table,
)


@pytest.fixture(scope="module")
def sample() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="module", params=["messy_shop", "sample"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def copy_with_replaced_table(
    folder: str, destination, table: str, rows: list[dict]
) -> str:
    shutil.copytree(folder, destination, dirs_exist_ok=True)
    write_table(destination / f"{table}.parquet", INPUT_TABLES[table], rows)
    return str(destination)


def copy_with_sales_before(folder: str, destination, cutoff: str) -> str:
    rows = read_input(folder, "stg_transactions")
    rows_before_cutoff = [
        row for row in rows if row["t_dat"] and row["t_dat"] < day(cutoff)
    ]
    return copy_with_replaced_table(
        folder, destination, "stg_transactions", rows_before_cutoff
    )


def test_assortment_reach_matches_greedy_reference(spark, folder):
    sales = sales_frame(folder)
    buyers = sales.groupby("article_id")["customer_id"].agg(set).to_dict()
    reached, expected = set(), []
    while len(expected) < 10 and len(reached) < sales["customer_id"].nunique():
        best_article = min(
            buyers, key=lambda article: (-len(buyers[article] - reached), article)
        )
        expected.append(
            (len(expected) + 1, best_article, len(buyers[best_article] - reached))
        )
        reached |= buyers[best_article]
    rows = assortment.assortment_reach(spark, folder).collect()
    assert [row[:3] for row in rows] == expected
    running_total = itertools.accumulate(gain for _, _, gain in expected)
    assert [row.reached_buyers for row in rows] == list(running_total)
    expected_pct = 100 * len(reached) / sales["customer_id"].nunique()
    assert float(rows[-1].reach_pct) == pytest.approx(expected_pct, abs=0.005)


def test_baseline_matches_ten_iterations_of_proportional_fitting(spark, messy_shop):
    _, calendar = query_star(
        messy_shop, "SELECT date, month, weekday, weather_code FROM dim_date"
    )
    _, sales = query_star(messy_shop, "SELECT product_type_name, date FROM sales")
    expected = []
    for product_type in {row[0] for row in sales}:
        units = {row[0]: sales.count((product_type, row[0])) for row in calendar}
        fitted = dict.fromkeys(units, 1.0)
        for feature_index in [1, 2, 3] * 10:
            for value in {row[feature_index] for row in calendar}:
                days = [row[0] for row in calendar if row[feature_index] == value]
                if total := sum(fitted[date] for date in days):
                    factor = sum(units[date] for date in days) / total
                    fitted |= {date: fitted[date] * factor for date in days}
        expected += [(product_type, date, units[date], fitted[date]) for date in units]
    assert_same_rows(
        rows_of(demand.calendar_weather_baseline(spark, messy_shop)), expected
    )


def test_forecast_covers_every_series_and_beats_mean_baseline(spark, sample):
    series_keys = ["region_name", "product_group_name"]
    sales = (
        sales_frame(sample)
        .dropna(subset="region_name")
        .fillna({"product_group_name": "?"})
    )
    train_units = sales[sales["date"] < "2019-12-04"].groupby(series_keys).size()
    actual = sales.groupby([*series_keys, "date"]).size()
    forecast = demand.demand_forecast(spark, sample).fillna("?").collect()
    assert len(forecast) == 28 * len(train_units)
    for row in forecast:
        assert row.actual_units == actual.get((*row[:2], pd.Timestamp(row.date)), 0)
        assert 0 <= row.forecast_units < 1e6
    error = sum(abs(row.forecast_units - row.actual_units) for row in forecast)
    assert error < 0.97 * sum(
        abs(train_units[row[:2]] / 337 - row.actual_units) for row in forecast
    )


@pytest.mark.parametrize(
    ("model", "cutoff", "outcome"),
    [
        (demand.demand_forecast, "2019-12-04", ["actual_units"]),
        (segmentation.repurchase_propensity, "2019-10-01", ["bought_again"]),
        (article_recommendations, "2019-12-01", []),
    ],
)
def test_predictions_do_not_leak_future_data(
    spark, messy_shop, tmp_path, model, cutoff, outcome
):
    train_folder = copy_with_sales_before(messy_shop, tmp_path, cutoff)
    predictions = rows_of(model(spark, messy_shop).drop(*outcome))
    assert predictions
    assert_same_rows(predictions, rows_of(model(spark, train_folder).drop(*outcome)))


def test_buyers_are_assigned_to_nearest_centroid(spark, folder):
    buyers = segmentation.customer_clusters(spark, folder).toPandas()
    assert set(buyers["customer_id"]) == set(sales_frame(folder)["customer_id"])
    log_features = np.log1p(
        buyers[["recency_days", "shopping_days", "revenue"]].astype(float)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(buyers["segment"]).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (distances.argmin(axis=1) == buyers["segment"]).mean() >= 0.98


def test_five_distinct_points_yield_five_segments(spark, tmp_path):
    prices = ["1.00"] * 300 + ["1.01", "1.02", "500.00", "90000.00"]
    dataset = shops.TINY_DATASET | {
        "stg_customers": [(f"c{n}",) for n in range(len(prices))],
        "stg_transactions": [
            ("2019-05-05", f"c{n}", 1, price, 1) for n, price in enumerate(prices)
        ],
    }
    buyers_df = segmentation.customer_clusters(spark, write_inputs(tmp_path, **dataset))
    segments = buyers_df.select("revenue", "segment").distinct().collect()
    assert sorted(row.segment for row in segments) == [0, 1, 2, 3, 4]


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_repurchase_propensity_beats_recency_baseline_and_is_calibrated(spark, sample):
    sales = sales_frame(sample)
    is_holdout = sales["date"] >= "2019-10-01"
    last_purchase_dates = sales[~is_holdout].groupby("customer_id")["date"].max()
    recency = (pd.Timestamp("2019-10-01") - last_purchase_dates).dt.days
    buyers = (
        segmentation.repurchase_propensity(spark, sample)
        .toPandas()
        .set_index("customer_id")
    )
    labels = buyers["bought_again"]
    probability = buyers["probability"]
    assert buyers["recency_days"].to_dict() == recency.to_dict()
    assert (labels == buyers.index.isin(sales[is_holdout]["customer_id"])).all()
    recency_auc = area_under_curve(-buyers["recency_days"], labels)
    assert area_under_curve(probability, labels) > recency_auc
    assert abs(probability.mean() - labels.mean()) < 0.07


def test_recommendations_are_unpurchased_complete_and_beat_best_sellers(spark, folder):
    sales = sales_frame(folder)
    is_holdout = sales["date"] >= "2019-12-01"
    purchased = (
        sales[~is_holdout].groupby("customer_id")["article_id"].agg(set).to_dict()
    )
    holdout = sales[is_holdout].groupby("customer_id")["article_id"].agg(set).to_dict()
    buyer_counts = (
        sales[~is_holdout].groupby("article_id")["customer_id"].nunique().to_dict()
    )
    best_sellers = sorted(
        buyer_counts, key=lambda article: (-buyer_counts[article], article)
    )

    recommendations = {customer: [] for customer in purchased}
    for row in sorted(article_recommendations(spark, folder).collect()):
        recommendations[row.customer_id].append(row)
    hits = baseline_hits = 0
    for customer, rows in recommendations.items():
        eligible = [
            article for article in best_sellers if article not in purchased[customer]
        ]
        recommended = {row.article_id for row in rows}
        scores = [row.score for row in rows]
        assert [row.place for row in rows] == list(range(1, min(12, len(eligible)) + 1))
        assert len(recommended) == len(rows) and recommended <= set(eligible)
        assert scores == sorted(scores, reverse=True)
        hits += not recommended.isdisjoint(holdout.get(customer, ()))
        baseline_hits += not set(eligible[:12]).isdisjoint(holdout.get(customer, ()))
    assert len(holdout) < 300 or hits > 2 * baseline_hits


def test_age_imputation_beats_median_baseline(spark, sample):
    buyers = ages.age_imputation(spark, sample).toPandas()
    assert sorted(buyers["customer_id"]) == sorted(
        set(sales_frame(sample)["customer_id"])
    )
    bands = pd.cut(
        buyers["predicted_age"], [0, 18, 25, 35, 45, 55, 65, 121], right=False
    )
    lower_bounds = buyers["predicted_range"].str.extract(r"(\d+)")[0].astype(int)
    assert list(lower_bounds) == [band.left for band in bands]
    mae = (buyers["predicted_age"] - buyers["age"]).abs().mean()
    assert mae < 0.85 * (buyers["age"].median() - buyers["age"]).abs().mean()


def test_age_imputation_does_not_leak_buyers_own_age(spark, messy_shop, tmp_path):
    customers = read_input(messy_shop, "stg_customers")
    modified = [
        row | {"age": 99.0} if row["customer_id"] == "c0" else row for row in customers
    ]
    before, after = (
        {
            row.customer_id: row.predicted_age
            for row in ages.age_imputation(spark, path).collect()
        }
        for path in (
            messy_shop,
            copy_with_replaced_table(messy_shop, tmp_path, "stg_customers", modified),
        )
    )
    assert after["c0"] == pytest.approx(before["c0"], abs=1e-9)
    assert after != pytest.approx(before)


def test_group_suggestions_beat_majority_class_baseline(spark, sample):
    articles = classification.product_group_suggestion(spark, sample).toPandas()
    assert articles["confidence"].between(0, 1).all()
    labelled = articles.dropna(subset="product_group_name")
    assert set(articles["suggested_group"]) <= set(labelled["product_group_name"])
    correct_count = (
        labelled["suggested_group"] == labelled["product_group_name"]
    ).sum()
    assert correct_count > 1.5 * labelled["product_group_name"].value_counts().max()


def test_group_suggestions_exclude_labels_from_same_product(spark, tmp_path):
    articles = [
        shops.make_article(1, group="Hats", product_code=1, prod_name="Wool cap"),
        shops.make_article(2, group="Socks", product_code=1, detail_desc="Wool cap"),
        shops.make_article(3, group="Coats"),
    ]
    multi_product_folder = write_inputs(tmp_path / "several", stg_articles=articles)
    rows = sorted(
        classification.product_group_suggestion(spark, multi_product_folder).collect()
    )
    assert [row[2:] for row in rows[:2]] == [("Coats", 1.0)] * 2
    assert rows[2].suggested_group != "Coats" and rows[2].confidence == pytest.approx(
        0.5
    )
    single_product_folder = write_inputs(tmp_path / "alone", stg_articles=articles[:2])
    rows = classification.product_group_suggestion(
        spark, single_product_folder
    ).collect()
    assert [row[2:] for row in rows] == [(None, None)] * 2


def test_lifetime_value_predicts_holdout_quarter(spark, sample):
    as_of = day("2020-01-01") - datetime.timedelta(weeks=13)
    predicted = lifetime_value.customer_lifetime_value(
        spark, sample, 13, 0.0, as_of
    ).toPandas()
    predicted = predicted.set_index("customer_id")[
        ["revenue", "lifetime_value"]
    ].astype(float)
    sales = sales_frame(sample)
    holdout = (
        sales[sales["date"] >= pd.Timestamp(as_of)]
        .groupby("customer_id")["cents"]
        .sum()
        / 100
    )
    actual = holdout.reindex(predicted.index, fill_value=0)
    assert predicted["lifetime_value"].sum() == pytest.approx(actual.sum(), rel=0.2)
    mae = (predicted["lifetime_value"] - actual).abs().mean()
    assert mae < (predicted["revenue"] / 3 - actual).abs().mean()


def test_segment_future_worth_sums_lifetime_values(spark, messy_shop):
    buyers = lifetime_value.customer_lifetime_value(spark, messy_shop).collect()
    assert all(
        0 <= row.active_probability <= 1 and row.lifetime_value >= 0 for row in buyers
    )
    segments = lifetime_value.segment_future_worth(spark, messy_shop).collect()
    totals = [row.future_worth for row in segments]
    assert totals == sorted(totals, reverse=True)
    assert float(sum(totals)) == pytest.approx(
        float(sum(row.lifetime_value for row in buyers))
    )
