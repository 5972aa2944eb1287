"""Tests for loading, reloading and maintaining a published warehouse."""

import uuid

import pytest
from pyspark.sql.functions import add_months, col, lit, raise_error, when

from starloom.crosscheck import load_crosscheck_sql
from starloom.operators.constraints import ConstraintViolation
from starloom.plans import full_load, maintenance, summary, table_loads
from starloom.plans import warehouse as warehouse_module
from starloom.plans.full_load import load_warehouse
from starloom.plans.scripts import run_script
from starloom.plans.warehouse import Warehouse
from starloom.quality.audit import warehouse_constraint_report
from starloom.reports.sales import units_sold
from starloom.schemas import (
    CUSTOMER_UPDATES,
    LATE_TRANSACTIONS,
    STAR_TABLES,
    STG_ARTICLES,
    STG_TRANSACTIONS,
)
from starloom.sources.feeds import Feeds
from starloom.sources.store import TableStore
from starloom.star import Star
from tests.shops import make_article, make_customer, extend_tiny_dataset
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    make_df,
    rows_of,
    write_inputs,
)


@pytest.fixture
def namespace() -> str:
    return f"shop_{uuid.uuid4().hex}"


@pytest.fixture
def warehouse(spark, tiny_shop, namespace, tmp_path) -> Warehouse:
    loaded_warehouse = Warehouse(spark, namespace, str(tmp_path / "it's här"))
    load_warehouse(Feeds.in_folder(spark, tiny_shop), loaded_warehouse, strict=True)
    return loaded_warehouse


def read_catalog_rows(warehouse: Warehouse, table: str) -> list[tuple]:
    """Read a table through the Spark catalog and return its rows sorted by key."""
    return sorted(rows_of(warehouse.spark.table(f"{warehouse.namespace}.{table}")))


def test_set_up_creates_typed_tables_idempotently(spark, namespace):
    warehouse = Warehouse(spark, namespace)
    warehouse.set_up()
    warehouse.set_up()
    assert warehouse.release == 1
    for table in STAR_TABLES:
        catalog_df = spark.table(f"{namespace}.{table.name}").drop("sale_month")
        assert catalog_df.dtypes == list(table.types.items())
        assert catalog_df.count() == (10 if table.name == "dim_region" else 0)


def test_rejects_conflicting_location_and_invalid_namespace(spark, namespace, tmp_path):
    Warehouse(spark, namespace).set_up()
    with pytest.raises(ValueError, match="already lives"):
        Warehouse(spark, namespace, str(tmp_path))
    with pytest.raises(ValueError, match="plain"):
        Warehouse(spark, "a; b")


def test_reload_preserves_regions_unless_reset(spark, tiny_shop, warehouse):
    initial_sales = read_catalog_rows(warehouse, "fact_sales")
    renamed_df = warehouse.read("dim_region").withColumn("region_name", lit("Island"))
    warehouse.replace_all({"dim_region": renamed_df.where("region_id = 0")})
    for reset, expected_name in ((False, "Island"), (True, "Gotland")):
        reopened = Warehouse(spark, warehouse.namespace)
        load_warehouse(Feeds.in_folder(spark, tiny_shop), reopened, reset=reset)
        regions = read_catalog_rows(warehouse, "dim_region")
        assert (len(regions), regions[0]) == (10, (0, expected_name))
        assert read_catalog_rows(warehouse, "fact_sales") == initial_sales


def test_failed_fact_load_preserves_previous_release(spark, warehouse, tmp_path):
    extra_rows = {
        "stg_customers": [make_customer("c5")],
        "stg_transactions": [("2019-07-01", "c5", 1, 1, 1)],
    }
    feeds = Feeds.in_folder(
        spark, write_inputs(tmp_path / "new", **extend_tiny_dataset(**extra_rows))
    )
    # Inject a failure on the last row.
    failing_price = when(col("customer_id") == "c5", raise_error("lost")).otherwise(
        col("price")
    )
    failing_feeds = feeds.replacing(
        transactions=feeds.transactions.withColumn("price", failing_price)
    )

    def get_row_counts() -> tuple[int, int]:
        return len(read_catalog_rows(warehouse, "dim_customer")), len(
            read_catalog_rows(warehouse, "fact_sales")
        )

    with pytest.raises(Exception, match="lost"):
        load_warehouse(failing_feeds, warehouse)
    assert (get_row_counts(), warehouse.star().customers.count()) == ((4, 6), 4)
    load_warehouse(feeds, warehouse)
    assert get_row_counts() == (5, 7)


INVALID_DATASET = extend_tiny_dataset(
    stg_articles=[make_article(None, "Scarf")],
    stg_customers=[
        make_customer("c1", 121.0, "b"),
        make_customer(""),
        make_customer("c6", fn=1e6),
    ],
    stg_weather=[("2019-01-01", 73), ("2020-01-01", 3)],
    stg_transactions=[
        ("2019-02-02", "c1", 1, None, None),
        ("2019-02-02", "c1", 1, "-0.01", 1),
    ],
)


def test_strict_load_raises_without_modifying_target(spark, warehouse, tmp_path):
    feeds = Feeds.in_folder(spark, write_inputs(tmp_path / "faulty", **INVALID_DATASET))
    before = sorted(tmp_path.rglob("*"))
    with pytest.raises(ConstraintViolation) as exc_info:
        load_warehouse(feeds, warehouse, strict=True)
    assert list(exc_info.value.breaches.values()) == [1] * 9
    assert sorted(tmp_path.rglob("*")) == before


def test_publish_gate_publishes_only_valid_feeds(
    spark, tiny_shop, messy_shop, namespace
):
    assert (
        not full_load.warehouse_publish_gate(spark, messy_shop, namespace)
        .first()
        .published
    )
    assert not spark.catalog.databaseExists(namespace)
    assert (
        full_load.warehouse_publish_gate(spark, tiny_shop, namespace).first().published
    )
    assert spark.table(f"{namespace}.fact_sales").count() == 6


def test_lenient_load_quarantines_rejected_rows_with_reasons(spark, tmp_path):
    warehouse = Warehouse(spark)
    load_warehouse(
        Feeds.in_folder(spark, write_inputs(tmp_path, **INVALID_DATASET)), warehouse
    )

    def read_rejected(feed: str, *columns: str) -> list[tuple]:
        return sorted(
            rows_of(warehouse.read(f"rejected_{feed}").select("reason", *columns))
        )

    assert read_rejected("articles", "product_type_name") == [("id_missing", "Scarf")]
    assert read_rejected("customers", "age") == [
        ("id_missing", None),
        ("id_repeated", 121.0),
    ]
    assert read_rejected("weather", "day", "weather_code") == [
        ("day_repeated", day("2019-01-01"), 73)
    ]
    reasons = (
        "article_unknown customer_unknown date_outside price_missing price_negative"
    )
    assert read_rejected("transactions") == [(reason,) for reason in reasons.split()]


def test_every_transaction_is_loaded_or_quarantined(
    spark, messy_shop, no_broadcast, tmp_path
):
    fact_df = table_loads.load_fact_sales(spark, messy_shop, str(tmp_path))
    assert_matches_sql(
        fact_df.drop("fact_id"), messy_shop, load_crosscheck_sql()["stream_fact_load"]
    )
    fact_ids = sorted(row.fact_id for row in fact_df.collect())
    assert fact_ids == list(range(1, len(fact_ids) + 1))
    rejected_df = TableStore(spark, str(tmp_path)).read(
        table_loads.REJECTED_TRANSACTIONS
    )
    assert (
        len(fact_ids) + rejected_df.count()
        == Feeds.in_folder(spark, messy_shop).transactions.count()
    )


def test_late_sales_are_appended_once_with_sequential_ids(spark, warehouse):
    before = read_catalog_rows(warehouse, "fact_sales")
    sale = ("2020-01-05", "2019-01-01", "c1", 1, "10.00", 1)
    orphan = (3, "2020-01-05", "2019-01-01", "c9", 1, "1.00", 1)
    late_df = make_df(
        spark, LATE_TRANSACTIONS, [(1, *sale), (1, *sale), (2, *sale), orphan]
    )
    for _ in range(2):
        maintenance.append_late_sales(warehouse, late_df)
        assert warehouse.release == 2
    appended = [
        (fact_id, day("2019-01-01"), "c1", 1, 1, 10, 1, 1) for fact_id in (7, 8)
    ]
    assert read_catalog_rows(warehouse, "fact_sales") == before + appended


def test_merges_late_arriving_dimensions_and_reprocesses_orphans(spark, warehouse):
    articles_df = make_df(
        spark, STG_ARTICLES, [make_article(4, "Cap", "Hats"), make_article(9, "Sock")]
    )
    updates = [
        make_customer("c1", 70.0) | {"update_id": 1, "sent_at": "2020-01-02"},
        make_customer("c9") | {"update_id": 2, "sent_at": "2020-01-02"},
        make_customer("") | {"update_id": 3, "sent_at": "2020-01-02"},
    ]
    stale_update = make_customer("c1", 30.0) | {"update_id": 9, "sent_at": "2020-01-01"}
    for batch in (updates, [*updates, stale_update]):
        maintenance.insert_absent_articles(warehouse, articles_df)
        maintenance.upsert_customers(warehouse, make_df(spark, CUSTOMER_UPDATES, batch))
        maintenance.readmit_quarantined(warehouse)
        assert warehouse.release == 4

    assert [row[4] for row in read_catalog_rows(warehouse, "dim_article")[3:]] == [
        "Hat",
        "Sock",
    ]
    customers = read_catalog_rows(warehouse, "dim_customer")
    assert (len(customers), customers[0][5:]) == (5, (70, "65+", None, None))
    assert_same_rows(rows_of(warehouse.star().customers), customers)
    assert warehouse.read(maintenance.REJECTED_UPDATES).count() == 1
    assert read_catalog_rows(warehouse, "fact_sales")[6:] == [
        (7, day("2019-05-05"), "c1", 9, 1, 99, 1, 5)
    ]
    still_rejected = warehouse.read(table_loads.REJECTED_TRANSACTIONS).collect()
    assert sorted(row.reason for row in still_rejected) == [
        "date_outside",
        "price_negative",
    ]


def test_summary_refresh_rewrites_only_affected_month_partitions(spark, tiny_shop):
    feeds = Feeds.in_folder(spark, tiny_shop)
    store = TableStore(spark)
    star = Star.from_feeds(feeds)
    summary.store_monthly_summary(store, star)
    before = set(store.tables[summary.MONTHLY_SUMMARY].folders)

    rows = [("2019-12-01", "c2", 2, "1.00", 1), ("2019-06-01", "c9", 2, "1.00", 1)]
    late_df = make_df(spark, STG_TRANSACTIONS, rows)
    full_star = star.with_transactions(feeds.transactions.union(late_df))
    summary.refresh_monthly_summary(store, full_star, star.with_transactions(late_df))
    changed_folders = before ^ set(store.tables[summary.MONTHLY_SUMMARY].folders)
    assert [folder.split("/")[1] for folder in changed_folders] == ["month=12"] * 2
    restated_df = summary.read_monthly_summary(store).where("restated")
    assert rows_of(restated_df) == [(12, 4, "Upper", 2, 21, 1, True)]


def test_star_is_pinned_to_its_release(warehouse):
    star = warehouse.star()
    warehouse.replace_all(
        {"dim_customer": warehouse.read("dim_customer").where("age > 60")}
    )
    assert (star.customers.count(), warehouse.star().customers.count()) == (4, 1)


def breaches(spark, source: str) -> dict[str, int]:
    rows = warehouse_constraint_report(spark, source).collect()
    assert len(rows) == 34
    return {
        f"{row.table_name}.{row.rule}": row.violations for row in rows if row.violations
    }


def test_audit_counts_violations_in_stored_star_schema(spark, warehouse):
    assert breaches(spark, warehouse.location) == {}
    sales_df = warehouse.read("fact_sales").where("customer_id = 'c2'")
    invalid_columns = {
        "price": -col("price"),
        "date": add_months("date", 12),
        "quantity": lit(0),
    }
    with warehouse.change():
        warehouse.append("fact_sales", sales_df.withColumns(invalid_columns))
        warehouse.replace(
            "dim_customer", warehouse.star().customers.where("customer_id > 'c1'")
        )
        warehouse.replace(
            "dim_region", warehouse.read("dim_region").where("region_id > 0")
        )
    assert breaches(spark, warehouse.location) == {
        "fact_sales.fact_id_repeated": 2,
        "fact_sales.price_not_negative": 2,
        "fact_sales.quantity_positive": 2,
        "fact_sales.date_unknown": 2,
        "fact_sales.customer_id_unknown": 3,
        "dim_customer.region_id_unknown": 1,
    }


def test_feed_audit_counts_violations_a_load_would_reject(spark, tmp_path):
    assert breaches(spark, write_inputs(tmp_path, **INVALID_DATASET)) == {
        "dim_article.article_id_null": 1,
        "dim_article.article_id_repeated": 1,
        "dim_customer.customer_id_repeated": 1,
        "dim_customer.age_plausible": 1,
        "dim_date.date_repeated": 1,
        "fact_sales.price_null": 1,
        "fact_sales.price_not_negative": 2,
        "fact_sales.sales_channel_id_null": 1,
        "fact_sales.date_unknown": 1,
        "fact_sales.customer_id_unknown": 1,
        "fact_sales.article_id_unknown": 1,
    }


def test_reload_preserves_tables_written_by_other_jobs(spark, tiny_shop, warehouse):
    summary.store_monthly_summary(warehouse, warehouse.star())
    before = rows_of(summary.read_monthly_summary(warehouse))
    load_warehouse(Feeds.in_folder(spark, tiny_shop), warehouse, reset=True)
    assert_same_rows(rows_of(summary.read_monthly_summary(warehouse)), before)


def test_new_session_attaches_star_and_staging_tables_by_name(
    spark, tiny_shop, namespace
):
    loaded_warehouse = Warehouse(spark)
    load_warehouse(Feeds.in_folder(spark, tiny_shop), loaded_warehouse, stage=True)
    new_session = spark.newSession()
    assert (
        Warehouse.attach(new_session, namespace, loaded_warehouse.location).release == 1
    )
    script = f"""
        -- It's all; of them.
        SELECT count(*), 'a;\\'' AS `b;` FROM stg_transactions;;
        CREATE TEMPORARY VIEW dear AS SELECT * FROM {namespace}.fact_sales /* ; */ WHERE price > 10;
        SELECT sum(price) FROM dear -- no last semicolon"""
    assert list(map(rows_of, run_script(new_session, script))) == [
        [(9, "a;'")],
        [(50,)],
    ]


def test_stale_catalog_entries_are_repaired_on_open(spark, warehouse):
    # TableStore publishes without updating the catalog, simulating a crash between the two steps.
    store = TableStore(spark, warehouse.location)
    store.replace_all(
        {"dim_article": store.read("dim_article").where("article_id = 1")}
    )
    assert len(read_catalog_rows(warehouse, "dim_article")) == 4
    assert (
        len(read_catalog_rows(Warehouse(spark, warehouse.namespace), "dim_article"))
        == 1
    )


def test_late_orphan_is_quarantined_once_then_reprocessed(spark, warehouse):
    orphan = (1, "2020-01-05", "2019-02-02", "c1", 8, "7.00", 1)
    late_df = make_df(spark, LATE_TRANSACTIONS, [orphan, orphan])

    def count_quarantined_and_loaded() -> list[int]:
        dfs = map(warehouse.read, (table_loads.REJECTED_TRANSACTIONS, "fact_sales"))
        return [df.where("article_id = 8").count() for df in dfs]

    for _ in range(2):
        maintenance.append_late_sales(warehouse, late_df)
        assert count_quarantined_and_loaded() == [1, 0]
    maintenance.insert_absent_articles(
        warehouse, make_df(spark, STG_ARTICLES, [make_article(8)])
    )
    maintenance.readmit_quarantined(warehouse)
    maintenance.append_late_sales(warehouse, late_df)
    assert count_quarantined_and_loaded() == [0, 1]


def test_add_year_is_idempotent_and_preserves_existing_year(
    spark, tiny_shop, warehouse
):
    before = read_catalog_rows(warehouse, "fact_sales")
    rows = [("2020-02-29", "c1", 1, "3.00", 1), ("2019-02-28", "c1", 1, "4.00", 1)]
    transactions_df = make_df(spark, STG_TRANSACTIONS, rows)
    feeds = Feeds.in_folder(spark, tiny_shop).replacing(transactions=transactions_df)
    for _ in range(2):
        maintenance.add_year(warehouse, feeds, 2020)
        maintenance.readmit_quarantined(warehouse)
        assert warehouse.release == 2
    leap_day_sale = (7, day("2020-02-29"), "c1", 1, 1, 3, 1, 2)
    assert read_catalog_rows(warehouse, "fact_sales") == [*before, leap_day_sale]
    assert read_catalog_rows(warehouse, "dim_date")[365] == (
        day("2020-01-01"),
        3,
        1,
        1,
        "Winter",
        3,
    )
    assert [
        row.reason for row in warehouse.read("rejected_transactions_2020").collect()
    ] == ["date_outside"]
    stars = warehouse.star(), warehouse.star(2020)
    assert [(star.dates.count(), star.lines.count()) for star in stars] == [
        (365, 6),
        (366, 1),
    ]
    assert rows_of(units_sold(spark, warehouse.location, 2020)) == [(1,)]


def test_rejects_default_warehouse_directory_on_cluster(spark, namespace, monkeypatch):
    monkeypatch.setattr(warehouse_module, "is_single_machine", lambda session: False)
    monkeypatch.setattr(
        type(spark.conf), "get", lambda *_: "file:/home/someone/spark-warehouse"
    )
    with pytest.raises(RuntimeError, match="shared folder"):
        Warehouse(spark, namespace)


def test_load_with_constraint_violations_is_not_published(spark, tiny_shop, warehouse):
    regions_df = warehouse.read("dim_region")
    warehouse.replace_all(
        {"dim_region": regions_df.union(regions_df.where("region_id = 0"))}
    )
    with pytest.raises(ConstraintViolation, match="dim_region.region_id_repeated: 1"):
        load_warehouse(Feeds.in_folder(spark, tiny_shop), warehouse)
    assert warehouse.release == 2
