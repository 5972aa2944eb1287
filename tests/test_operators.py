"""Test the generic operators against brute-force Python reference implementations."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from starloom.operators import joins, keyed, similarity
from starloom.operators.components import connected_components
from starloom.operators.constraints import (
    ConstraintViolation,
    check_tables,
    enforce_constraints,
)
from starloom.operators.coverage import greedy_cover
from starloom.operators.itemsets import find_frequent_itemsets
from starloom.operators.ranking import with_running_totals
from starloom.operators.similarity import find_similar_sets
from starloom.schemas import FACT_SALES, STAR_TABLES
from starloom.scratch import materialize, scratch_scope
from tests.support import assert_same_rows, make_df, get_query_plan, rows_of, settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    key = when(col("id") % 3 == 0, 0).when(col("id") % 11 != 0, col("id") % 20)
    df = spark.range(0, 600, numPartitions=6).select(key.alias("key"), "id")
    lookup_df = spark.range(12).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    shards_df = spark.createDataFrame([(0, 4), (15, 3)], "key bigint, _shards int")
    salted_df = joins.salted_join(df, lookup_df, ["key"], how, shards_df)
    assert_same_rows(rows_of(salted_df), rows_of(df.join(lookup_df, "key", how)))


@pytest.mark.parametrize("hot_key", [0, None])
def test_lookup_spreads_identical_hot_key_rows_across_partitions(
    spark, no_broadcast, hot_key
):
    row_count = 4_500_000
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 1_000)
    df = spark.range(0, row_count, numPartitions=24).select(key.alias("key"))
    lookup_df = spark.range(1_000).select(col("id").alias("key"), lit(1).alias("value"))
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 48}
    ):
        joined_df = joins.lookup(df, lookup_df, "key", "left")
        stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), F.sum("value"))
            .collect()
        )
    assert sum(partition[1] for partition in stats) == row_count
    assert max(partition[1] for partition in stats) < row_count / 6


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_batch_filters_large_table_before_shuffle(spark, how):
    batch_df = spark.range(-2, 3).select(nullif("id", lit(0)).alias("id"))
    lookup_df = spark.range(100_000).withColumn("value", col("id") * 2)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        joined_df = joins.lookup(batch_df, lookup_df, "id", how)
        assert "BroadcastHashJoin LeftSemi" in get_query_plan(joined_df)
        assert_same_rows(
            rows_of(joined_df), rows_of(batch_df.join(lookup_df, "id", how))
        )


def test_key_source_is_reusable_across_scratch_scopes(spark, no_broadcast):
    df = spark.range(10)
    source = joins.KeySource(df, "id")
    for _ in range(2):
        with scratch_scope():
            assert (
                joins.lookup(df, spark.range(5), "id", key_source=source).count() == 5
            )


def test_fits_broadcast_checks_actual_size(spark):
    short_text_df = spark.range(200).select("id", lit("x").alias("text"))
    long_text_df = spark.range(200).select("id", lit("x" * 500).alias("text"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert (
            joins.estimate_size_bytes(short_text_df)
            == joins.estimate_size_bytes(long_text_df)
            > 1000
        )
        assert joins.fits_broadcast(short_text_df)
        assert not joins.fits_broadcast(long_text_df)
        assert not joins.fits_broadcast(spark.range(10**15))


def test_smallest_per_key_returns_one_whole_row_with_nulls_last(spark):
    rows = [(1, None, "a", "a"), (1, 2, None, "b"), (1, 2, "z", None), (1, 2, "z", "c")]
    rows.append((2, None, None, None))
    df = spark.createDataFrame(rows, "k int, a int, b string, c string")
    expected = [(1, 2, "z", "c"), (2, None, None, None)]
    assert_same_rows(rows_of(keyed.smallest_per_key(df, ["k"])), expected)


def test_get_rows_to_insert_skips_existing_keys_and_deduplicates(spark):
    target_df = spark.createDataFrame([(1, "old")], "k int, v string")
    incoming_df = spark.createDataFrame(
        [(1, "new"), (2, "b"), (2, "a")], "k int, v string"
    )
    assert rows_of(keyed.get_rows_to_insert(target_df, incoming_df, "k")) == [(2, "a")]


def test_count_surplus_rows_accounts_for_duplicates(spark):
    df = spark.createDataFrame(
        [(1, None)] * 4 + [(1, "b"), (2, "c")], "k int, v string"
    )
    surplus_df = keyed.count_surplus_rows(
        df, spark.createDataFrame([(1, None), (2, "c")], df.schema)
    )
    assert_same_rows(rows_of(surplus_df), [(1, None, 3), (1, "b", 1)])


def test_conform_to_schema_fills_only_missing_columns(spark):
    input_df = make_df(spark, FACT_SALES, [(1, "2019-01-01", "c", 1, 1, "1.00", 3)])
    assert keyed.conform_to_schema(input_df, FACT_SALES).first().quantity == 3
    assert (
        keyed.conform_to_schema(input_df.drop("quantity"), FACT_SALES).first().quantity
        == 1
    )


def test_serial_keys_are_contiguous_and_deterministic(spark):
    df = spark.range(0, 100, numPartitions=7).withColumn("load", col("id") % 3)
    materialized_df = materialize(df, "test")
    keyed_df = keyed.with_serial_key(materialized_df, "serial", after=10)
    first_run = sorted(rows_of(keyed_df))
    assert [row[0] for row in first_run] == list(range(11, 111))
    with settings(spark, {"spark.sql.files.maxPartitionNum": 2}):
        assert sorted(rows_of(keyed_df.select("*"))) == first_run
    scoped_df = keyed.with_serial_key(materialized_df, "serial", scope=["load"]).select(
        "load", "serial"
    )
    assert sorted(rows_of(scoped_df)) == sorted((n % 3, n // 3 + 1) for n in range(100))


def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(500).withColumn("amount", col("id") % 7)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        totals_df = with_running_totals(
            df, [desc("amount"), col("id")], {"sum": col("amount")}
        )
    sorted_ids = sorted(range(500), key=lambda n: (-(n % 7), n))
    prefix_sums = list(itertools.accumulate((n % 7 for n in sorted_ids), initial=0))
    expected = [
        (n, n % 7, prefix_sums[i], prefix_sums[-1]) for i, n in enumerate(sorted_ids)
    ]
    assert_same_rows(rows_of(totals_df), expected)


def test_every_constraint_reports_its_violation_count(spark):
    valid_sale = ("2019-01-01", "c", 1, 1, "1.00", 1)
    rows_by_table = {
        "dim_region": [(0, "a"), (0, "b"), (10, None), (None, "c")],
        "dim_date": [
            ("2019-01-01", 8, 54, 13, "Wet"),
            ("2019-01-01",),
            (None, 1, 1, 1, "Winter"),
        ],
        "dim_customer": [
            {"customer_id": "c", "age": 121, "region_id": 5},
            {"customer_id": "c", "age_range": "UNKNOWN"},
            {"age_range": "UNKNOWN"},
        ],
        "dim_article": [(1,), (65,), (-63,), (-63,), (None,)],
        "fact_sales": [
            (1, "2019-01-02", "x", 2, 1, "-0.01", 0),
            (1,),
            (None, *valid_sale),
        ],
    }
    dfs = {
        table.name: make_df(spark, table, rows_by_table[table.name])
        for table in STAR_TABLES
    }
    checks_df = materialize(check_tables(STAR_TABLES, dfs.get), "test")
    with pytest.raises(
        ConstraintViolation, match="fact_sales.price_not_negative: 1"
    ) as exc_info:
        enforce_constraints(checks_df)
    assert list(exc_info.value.breaches.values()) == [1] * checks_df.count() == [1] * 34


def test_connected_components_handles_long_chain_star_and_self_loop(spark):
    chain = [(n, n + 1) for n in range(300)]
    star = [(1000, n) for n in range(1001, 1200)]
    edges = [*chain, *star, *star, (5000, 5000), (6001, 6000)]
    components = {}
    edges_df = spark.createDataFrame(edges, "a int, b int")
    for node, component in rows_of(connected_components(edges_df)):
        components.setdefault(component, set()).add(node)
    expected = [set(range(301)), set(range(1000, 1200)), {6000, 6001}]
    assert sorted(components.values(), key=min) == expected


def make_random_sets(seed: int) -> dict[int, set[str]]:
    """Generate overlapping sets of widely varying size, most sharing two high-frequency members."""
    rng = random.Random(seed)
    sets = {}
    for set_id in range(90):
        member_pool = range(set_id % 5 * 25, set_id % 5 * 25 + 50)
        members = rng.sample(member_pool, rng.choice([1, 2, 3, 8, 8, 11, 20, 45]))
        sets[set_id] = {f"m{n}" for n in members} | {
            h for h in ("h1", "h2") if rng.random() < 0.9
        }
    return sets | {90: set(sets[3]), 91: set(sets[3])}


def make_memberships_df(spark, sets):
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]
    return materialize(
        spark.createDataFrame(rows, "set_id bigint, member string"), "test"
    )


@pytest.mark.parametrize(
    ("threshold", "min_size", "hub"),
    [(0.3, 10, 256), (0.5, 1, 256), (1.0, 1, 256), (0.3, 1, 4)],
)
def test_find_similar_sets_matches_brute_force(
    spark, monkeypatch, threshold, min_size, hub
):
    monkeypatch.setattr(similarity, "HUB_SPREAD", hub)
    sets = make_random_sets(seed=3)
    eligible_ids = [set_id for set_id in sets if len(sets[set_id]) >= min_size]
    pairs = [
        (
            a,
            b,
            len(sets[a]),
            len(sets[b]),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in itertools.combinations(eligible_ids, 2)
    ]
    expected = [pair for pair in pairs if pair[-1] >= threshold]
    assert expected
    assert_same_rows(
        rows_of(
            find_similar_sets(make_memberships_df(spark, sets), threshold, min_size)
        ),
        expected,
    )


def test_high_frequency_members_do_not_inflate_candidate_pairs(spark, monkeypatch):
    row_counts = []
    original_candidates = similarity._candidates

    def candidates_spy(df, threshold):
        row_counts.append(df.count())
        return original_candidates(df, threshold)

    monkeypatch.setattr(similarity, "_candidates", candidates_spy)
    # All 20,000 ten-member sets share four members; only the first two sets share a fifth.
    member_expr = (
        "CASE WHEN id % 10 < 4 THEN id % 10 WHEN id = 14 THEN 4 ELSE id END AS member"
    )
    memberships_df = spark.range(200_000).selectExpr("id div 10 AS set_id", member_expr)
    assert rows_of(find_similar_sets(memberships_df, 0.3, 10)) == [
        (0, 1, 10, 10, 5 / 15)
    ]
    assert row_counts == [6 * 20_000 + 2]


def test_serial_keys_are_unchanged_above_broadcast_file_limit(spark, monkeypatch):
    materialized_df = materialize(spark.range(0, 1000, numPartitions=7), "test")
    expected = rows_of(keyed.with_serial_key(materialized_df, "key"))
    monkeypatch.setattr(keyed, "MAX_BROADCAST_FILES", 2)
    assert_same_rows(rows_of(keyed.with_serial_key(materialized_df, "key")), expected)


@pytest.mark.parametrize("shortlist_size", [2, 500])
def test_greedy_cover_matches_reference_for_any_shortlist_size(spark, shortlist_size):
    sets, covered, expected = make_random_sets(seed=4), set(), []
    for _ in range(5):
        best_id = min(sets, key=lambda set_id: (-len(sets[set_id] - covered), set_id))
        expected.append((best_id, len(sets[best_id] - covered)))
        covered |= sets[best_id]
    assert greedy_cover(make_memberships_df(spark, sets), 5, shortlist_size) == expected


def test_find_frequent_itemsets_handles_basket_with_all_items(spark):
    rng = random.Random(5)
    baskets = [
        (sorted(rng.sample(range(-2, 12), rng.randrange(7))), 1) for _ in range(200)
    ]
    baskets.append((list(range(-2, 14)), 3))
    counts = Counter()
    for items, weight in baskets:
        for size in range(1, 5):
            counts.update(dict.fromkeys(itertools.combinations(items, size), weight))
    expected = {items: weight for items, weight in counts.items() if weight >= 6}
    assert max(map(len, expected)) == 4
    baskets_df = materialize(
        spark.createDataFrame(baskets, "items array<int>, weight bigint"), "test"
    )
    itemsets_df = find_frequent_itemsets(baskets_df, min_weight=6, max_size=4)
    assert {tuple(items): weight for items, weight in itemsets_df.collect()} == expected
