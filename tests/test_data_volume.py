"""Test shuffle volume, write volume and per-task data size, which limit how far jobs scale."""

import hashlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from starloom.functions.packed_ids import pack_id_columns, unpack_id_columns
from starloom.jobs import JOBS
from starloom.operators.constraints import check_tables
from starloom.operators.coverage import greedy_cover
from starloom.operators.folding import aggregate_by_key
from starloom.operators.joins import ROWS_PER_SHARD, lookup
from starloom.operators.keyed import (
    aggregate_by_id_block,
    find_duplicate_candidates,
    exclude_ids,
)
from starloom.plans.dimensions import (
    build_dim_article,
    build_dim_customer,
    get_rejected_customers,
)
from starloom.plans.fact import validate_transactions
from starloom.plans.full_load import load_warehouse
from starloom.plans.table_loads import article_tables, customer_tables
from starloom.plans.warehouse import Warehouse
from starloom.reports.exports import PACK_GRAINS
from starloom.schemas import STAR_TABLES, STG_CUSTOMERS, Table
from starloom.scratch import materialize
from starloom.sources.feeds import Feeds
from starloom.sources.store import publish_table
from starloom.star import open_star
from starloom.streaming import sales
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    make_df,
    rows_of,
    settings,
    count_shuffled_rows,
    get_shuffle_schemas,
    write_inputs,
)


def hex_id(number: int) -> str:
    return hashlib.sha256(str(number).encode()).hexdigest()


@pytest.fixture
def shuffles(monkeypatch) -> list[dict]:
    """Capture the shuffle schemas of every DataFrame written to Parquet."""
    schemas = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        schemas.extend(get_shuffle_schemas(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return schemas


def customer_id_types(shuffles: list[dict], beside: str) -> set[str]:
    return {s["customer_id"] for s in shuffles if {"customer_id", beside} <= s.keys()}


def test_id_packing_is_compact_and_lossless(spark, no_broadcast):
    ids = [
        hex_id(1),
        hex_id(1).upper(),
        "ab",
        "ab\n",
        " ab",
        "abc",
        "0abc",
        "61",
        "a",
        "é",
        "",
    ]
    df = spark.createDataFrame([(text,) for text in [*ids, None]], "id string")
    packed_df = pack_id_columns(df, "id")
    assert len(packed_df.first().id) == 33
    assert rows_of(unpack_id_columns(packed_df, "id")) == rows_of(df)
    lookup_df = spark.createDataFrame(
        [(text, text) for text in ids], "id string, found string"
    )
    assert sorted(rows_of(lookup(df, lookup_df, "id"))) == sorted(rows_of(lookup_df))


def test_similar_articles_shuffles_integer_buyer_ids_and_narrow_pairs(
    spark, tiny_shop, shuffles
):
    JOBS["similar_articles"](spark, tiny_shop)
    assert {s["member"] for s in shuffles if "member" in s} == {"long"}
    (pair_schema,) = (s for s in shuffles if {"small", "large"} <= s.keys())
    assert list(pair_schema) == ["part", "small", "small_size", "needed", "large"]


def test_small_table_with_many_rows_is_read_in_multiple_partitions(spark, tmp_path):
    days_df = spark.range(0, 2_500_000, numPartitions=1).selectExpr("id % 365 AS day")
    stored_df = publish_table(days_df, str(tmp_path), "days")
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert sorted(row_counts) == [500_000, 1_000_000, 1_000_000]
    assert stored_df.rdd.getNumPartitions() > 1


def test_duplicate_dates_are_counted_exactly(spark):
    calendar = Table("calendar", {"date": "date"}, key="date")
    dates = ["1969-12-31", "1969-12-31", "2019-01-01", "2019-03-06", "2019-03-06", None]
    df = make_df(spark, calendar, [(date,) for date in dates])
    violations_df = check_tables([calendar], lambda _: df).select("rule", "violations")
    assert dict(rows_of(violations_df)) == {"date_repeated": 2, "date_null": 1}


def test_repeated_long_ids_are_stored_compactly(spark, tmp_path):
    ids_df = spark.range(0, 200_000, numPartitions=1)
    ids_df = ids_df.selectExpr("sha2(string(id div 2 % 25000), 256) AS customer_id")
    publish_table(ids_df, str(tmp_path), "ids")
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 200_000 * 8
    )


def test_fact_load_shuffles_packed_ids(spark, tiny_shop, shuffles):
    JOBS["load_fact_sales"](spark, tiny_shop)
    assert customer_id_types(shuffles, beside="fact_id") == {"binary"}


def test_validation_against_large_dimensions_does_not_shuffle_transactions(
    spark, tmp_path
):
    reasons = {
        (hex_id(1), 1): None,
        (hex_id(1).upper(), 1): "customer_unknown",
        (hex_id(-1), 1): "customer_unknown",
        (None, 1): "customer_missing",
        (hex_id(2), -1): "article_unknown",
        (hex_id(2), None): "article_missing",
    }
    folder = write_inputs(
        tmp_path,
        stg_transactions=[("2019-07-01", *keys, "1.00", 1) for keys in reasons] * 2,
        stg_customers=[(hex_id(number % 9_000),) for number in range(10_000)],
        stg_articles=[(number % 29_000,) for number in range(30_000)],
    )
    feeds = Feeds.in_folder(spark, folder)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        validated_df = validate_transactions(
            feeds.transactions, feeds.customers, feeds.articles, 2019
        )
        assert get_shuffle_schemas(validated_df) == []
        actual = [
            ((row.customer_id, row.article_id), row.reason)
            for row in validated_df.collect()
        ]
    assert actual == list(reasons.items()) * 2


def test_partitioned_write_uses_concurrent_writers_unless_overridden(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    df = spark.sql("SELECT 1 AS a, 2 AS b")
    with settings(spark, {conf_key: "0"}):
        materialize(df, "test", partition_by=("b",))
        assert spark.conf.get(conf_key) == "0"
        spark.conf.unset(conf_key)
        materialize(df, "test", partition_by=("b",))
        assert int(spark.conf.get(conf_key)) > 12


def test_only_duplicate_customers_are_compared_on_all_columns(spark, no_broadcast):
    duplicates = [("a", 1.0), ("a", 1.0), ("a", 1.0), ("b", 1.0), ("b", 0.0)]
    customers_df = make_df(
        spark, STG_CUSTOMERS, duplicates + [(hex_id(n),) for n in range(100)]
    )
    candidates_df = find_duplicate_candidates(customers_df, "customer_id").select(
        "customer_id", "fn"
    )
    assert sorted(rows_of(candidates_df)) == sorted(duplicates)
    rejected_df = get_rejected_customers(customers_df).select(
        "customer_id", "fn", "copies"
    )
    assert sorted(rows_of(rejected_df)) == [("a", 1.0, 2), ("b", 1.0, 1)]


def test_streamed_sales_are_shuffled_with_packed_ids(spark, tiny_shop, shuffles):
    sales.stream_fact_load(spark, tiny_shop)
    assert customer_id_types(shuffles, beside="price") == {"binary"}


def test_id_blocks_count_distinct_ids_exactly_in_few_rows(spark):
    ids = [*range(-64, 640), 5, 63, 63, None, 2**63 - 1]
    blocks = aggregate_by_id_block(
        spark.createDataFrame([(n,) for n in ids], "id bigint"), "id"
    ).collect()
    assert sum(block.distinct_ids for block in blocks) == 705
    assert len(blocks) == 13


def test_streamed_rankings_join_customers_on_packed_ids(
    spark, tiny_shop, no_broadcast, shuffles
):
    sales.stream_top_groups_by_region(spark, tiny_shop)
    assert customer_id_types(shuffles, beside="price") == {"binary"}


def test_recommendations_defer_customer_id_lookup(spark, tiny_shop, shuffles):
    shuffles += get_shuffle_schemas(JOBS["article_recommendations"](spark, tiny_shop))
    assert [list(s) for s in shuffles if "customer_id" in s] == [["customer_id"]]


def test_streamed_revenue_joins_customers_on_packed_ids(
    spark, tiny_shop, no_broadcast, shuffles
):
    sales.stream_daily_revenue(spark, tiny_shop)
    assert customer_id_types(shuffles, beside="price") == {"binary"}


def test_readmit_orphans_report_does_not_shuffle_fact_ids(spark, tiny_shop):
    assert not any(
        "fact_id" in s
        for s in get_shuffle_schemas(JOBS["readmit_orphans"](spark, tiny_shop))
    )


def test_age_imputation_counts_features_after_partitioning_by_buyer(
    spark, tiny_shop, shuffles
):
    JOBS["age_imputation"](spark, tiny_shop)
    assert shuffles and not any("feature" in s for s in shuffles)


def test_aggregate_by_key_preaggregates_hot_keys_without_losing_rows(spark):
    key_expr = "CASE WHEN id < 10 THEN 'x' WHEN id >= 14 THEN 'ab' END AS key"
    df = spark.range(3 * ROWS_PER_SHARD + 14).selectExpr(key_expr)
    counts_df = aggregate_by_key(
        df, "key", lambda part: part, lambda part: part.groupBy("key").count()
    )
    assert [list(s) for s in get_shuffle_schemas(counts_df)] == [
        ["key"],
        ["key", "count"],
    ]
    assert set(rows_of(counts_df)) == {("x", 10), (None, 4), ("ab", 3 * ROWS_PER_SHARD)}


def test_customer_summary_shuffles_sales_once(spark, tiny_shop):
    schemas = get_shuffle_schemas(JOBS["customer_summary"](spark, tiny_shop))
    (sales_schema,) = (
        s for s in schemas if {"customer_id", "product_group_name"} <= s.keys()
    )
    assert sales_schema["customer_id"] == "binary"


def test_shared_summaries_join_customers_on_packed_ids(
    spark, tiny_shop, no_broadcast, shuffles
):
    open_star(spark, tiny_shop).summarised(*PACK_GRAINS)
    assert customer_id_types(shuffles, beside="price") == {"binary"}


def test_monthly_buyers_are_counted_by_packed_ids(spark, tiny_shop, shuffles):
    JOBS["monthly_summary_refresh"](spark, tiny_shop)
    assert customer_id_types(shuffles, beside="month") == {"binary"}


def test_text_scoring_does_not_shuffle_per_group_rows(spark, messy_shop, shuffles):
    expected = rows_of(JOBS["product_group_suggestion"](spark, messy_shop))
    with settings(spark, NO_BROADCAST):
        assert_same_rows(
            rows_of(JOBS["product_group_suggestion"](spark, messy_shop)), expected
        )
    assert not any({"digest", "group"} <= s.keys() for s in shuffles)


def test_running_totals_are_summed_by_packed_ids(spark, tiny_shop, shuffles):
    sales.stream_customer_totals(spark, tiny_shop)
    assert customer_id_types(shuffles, beside="bit_or") == {"binary"}


def test_assortment_reach_shuffles_integer_buyer_ids(spark, tiny_shop, shuffles):
    JOBS["assortment_reach"](spark, tiny_shop)
    assert {s["member"] for s in shuffles if "member" in s} == {"long"}


def test_late_sales_report_does_not_shuffle_fact_ids(spark, tiny_shop):
    report_df = JOBS["fact_append_late_sales"](spark, tiny_shop)
    assert not any("fact_id" in s for s in get_shuffle_schemas(report_df))


def test_staged_transactions_and_fact_table_use_zstd(spark, tiny_shop, tmp_path):
    warehouse = Warehouse(spark, location=str(tmp_path))
    load_warehouse(Feeds.in_folder(spark, tiny_shop), warehouse, stage=True)
    for table in ("stg_transactions", "fact_sales"):
        footers = map(pq.read_metadata, (tmp_path / table).rglob("*.parquet"))
        assert {footer.row_group(0).column(1).compression for footer in footers} == {
            "ZSTD"
        }


def test_micro_batch_is_written_only_to_fact_and_quarantine_tables(
    spark, tiny_shop, monkeypatch
):
    row_counts = []
    original_write = DataFrameWriter.parquet

    def count_and_write(writer, *args, **kwargs):
        if "price" in writer._df.columns:
            row_counts.append(writer._df.count())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    sales.stream_fact_load(spark, tiny_shop)
    assert sum(row_counts) == Feeds.in_folder(spark, tiny_shop).transactions.count()


def test_dimension_loads_shuffle_only_rows_with_duplicate_keys(spark, tmp_path):
    customers = [(hex_id(n), 1.0) for n in range(3_000)]
    articles = [(n, 7) for n in range(30_000)]
    folder = write_inputs(
        tmp_path,
        stg_customers=[
            *customers,
            (hex_id(1), 0.0),
            (hex_id(2), None),
            (None,),
            (None,),
            ("",),
        ],
        stg_articles=[*articles, (1, 6), (2, None), (None,), (None,)],
    )
    feeds = Feeds.in_folder(spark, folder)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        tables = customer_tables(feeds) | article_tables(feeds)
    for name, key, expected_df in (
        ("dim_customer", "customer_id", build_dim_customer(feeds.customers)),
        ("dim_article", "article_id", build_dim_article(feeds.articles)),
    ):
        assert_same_rows(rows_of(tables[name]), rows_of(expected_df))
        assert count_shuffled_rows(tables[name], key) == 2


def test_daily_revenue_aggregates_baskets_before_large_customer_join(spark, tmp_path):
    basket = [
        (1, "99999999.99", 1),
        (1, "99999999.99", 1),
        (2, "0.01", 1),
        (2, "0.00", 2),
    ]
    invalid_lines = [
        (3, "1.00", 1),
        (None, "1.00", 1),
        (1, None, 1),
        (1, "-1.00", 1),
        (1, "1.00", None),
    ]
    buyers = [hex_id(1), hex_id(2), "homeless", hex_id(-1), None]
    folder = write_inputs(
        tmp_path,
        stg_transactions=[
            ("2019-07-01", b, *line) for b in buyers for line in basket + invalid_lines
        ],
        stg_customers=[
            {"customer_id": hex_id(n), "postal_code": "4"} for n in range(3_000)
        ]
        + [("homeless",)] * 2,
        stg_articles=[(1,), (2,), (2,)],
    )
    star = open_star(spark, folder)
    group_cols = ["date", "region_id", "sales_channel_id"]
    expected = rows_of(star.totals(*group_cols))
    assert len(expected) == 4
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        assert_same_rows(rows_of(star.basket_totals(*group_cols)), expected)
        assert_same_rows(rows_of(sales.stream_daily_revenue(spark, folder)), expected)
        replicated_df = Feeds.in_folder(spark, folder).transactions.crossJoin(
            spark.range(0, 100, 1, 1)
        )
        totals_df = star.with_transactions(replicated_df).basket_totals(*group_cols)
        assert sum(row.units for row in totals_df.collect()) == 1_200
    assert count_shuffled_rows(totals_df, "revenue") == 8
    assert count_shuffled_rows(totals_df, "price") == 0


def test_published_fact_checks_and_buyer_counts_minimize_shuffle_data(spark, tiny_shop):
    warehouse = Warehouse(spark)
    load_warehouse(Feeds.in_folder(spark, tiny_shop), warehouse)
    schemas = get_shuffle_schemas(check_tables(STAR_TABLES, warehouse.read))
    assert sum({"customer_id", "article_id"} <= s.keys() for s in schemas) == 1
    for source in (warehouse.location, tiny_shop):
        buyers_df = JOBS["purchasing_customers"](spark, source)
        assert customer_id_types(
            get_shuffle_schemas(buyers_df), beside="customer_id"
        ) == {"binary"}
        assert rows_of(buyers_df) == [(3,)]


def test_greedy_cover_drops_covered_members_without_shuffling_sets(spark, shuffles):
    members_df = spark.range(200_000).selectExpr(
        "greatest(id div 20000, 7) AS set_id", "id AS member"
    )
    members_df = materialize(members_df, "test")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        assert greedy_cover(members_df, 2, shortlist_size=1) == [
            (7, 160_000),
            (8, 20_000),
        ]
    assert not any("set_id" in s for s in shuffles)


def test_exclude_ids_is_exact_at_block_boundaries(spark):
    retained_ids = [-65, -1, 1, 62, 64, 2**63 - 2, None]
    excluded_ids = [-(2**63), -64, 0, 63, 63, 2**63 - 1]
    df, excluded_df = (
        spark.createDataFrame([(n,) for n in ids], "id bigint")
        for ids in (retained_ids + excluded_ids, [*excluded_ids, None])
    )
    assert_same_rows(
        rows_of(exclude_ids(df, excluded_df, "id")), [(n,) for n in retained_ids]
    )


def test_inventory_and_key_checks_do_not_shuffle_string_ids(spark, tiny_shop, tmp_path):
    inventory_df = JOBS["warehouse_sql_by_name"](spark, tiny_shop, str(tmp_path))
    checks_df = check_tables(STAR_TABLES, Warehouse(spark, location=str(tmp_path)).read)
    for df in (inventory_df, checks_df):
        assert not any(
            s.get("customer_id") == "string" for s in get_shuffle_schemas(df)
        )
