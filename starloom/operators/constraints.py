"""Primary key, not-null, check and foreign key constraints, validated by full-table queries.

Parquet enforces none of these, so each load counts violations before it publishes. Every check
returns rows of ``table_name``, ``rule`` and ``violations``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from starloom.functions.packed_ids import (
    pack_id_sql,
    get_string_columns,
    pack_id_columns,
)
from starloom.operators.joins import union_all
from starloom.schemas import Table


class ConstraintViolation(Exception):
    """A load failed validation. ``breaches`` maps ``(table, rule)`` to the violation count."""

    def __init__(self, violations: dict[tuple[str, str], int]):
        self.breaches = violations
        parts = (
            f"{table}.{rule}: {count}"
            for (table, rule), count in sorted(violations.items())
        )
        super().__init__(", ".join(parts))


def count_violations(
    df: DataFrame, table_name: str, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count, in one pass, the rows for which each named condition is true."""
    counts = [
        struct(lit(rule).alias("rule"), count_if(condition).alias("violations"))
        for rule, condition in conditions.items()
    ]
    summary = df.agg(array(*counts).alias("counts"))
    return summary.select(lit(table_name).alias("table_name"), inline("counts"))


def check_unique(
    df: DataFrame, table_name: str, keys: Sequence[str], rule: str
) -> DataFrame:
    """Count the non-null keys that occur more than once."""
    key_counts = df.select(*keys).dropna().groupBy(*keys).count()
    return count_violations(key_counts, table_name, {rule: col("count") > 1})


def check_tables(
    tables: Sequence[Table],
    read_table: Callable[[str], DataFrame],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Count violating rows per table and rule. Keys are checked within each ``scope`` group."""
    table_dfs = {table.name: read_table(table.name) for table in tables}
    results = []
    for table in tables:
        df = table_dfs[table.name]
        # Add a zero count for every rule so that rules without violations appear in the result.
        rules = [
            *_build_rule_sql(table),
            *(f"{key}_unknown" for key in table.references),
        ]
        one_row = df.sparkSession.range(0, 1, numPartitions=1)
        counts = [
            one_row.select(
                explode(lit(rules)).alias("rule"), lit(0).alias("violations")
            ),
            _count_table_violations(df, table, scope),
        ]
        if parents := {
            key: table_dfs[parent] for key, parent in table.references.items()
        }:
            counts.append(_count_orphan_keys(df, parents, scope))
        results.append(union_all(counts).withColumn("table_name", lit(table.name)))
    by_rule = union_all(results).groupBy("table_name", "rule")
    return by_rule.agg(F.sum("violations").alias("violations"))


def _key_bitmap_sql(table: Table) -> tuple[str, str]:
    """Return SQL expressions to group rows by key and to count each group's distinct keys.

    Bigint and date keys are bucketed into 64-bit bitmaps. This reduces the shuffle by up to 64x
    for consecutive values such as fact ids or calendar dates.
    """
    key = table.key
    numeric_key = {"bigint": key, "date": f"unix_date({key})"}.get(table.types[key])
    if numeric_key is None:
        return (
            pack_id_sql(key) if table.types[key] == "string" else key
        ), f"least(count({key}), 1)"
    bitmap = f"bit_or(shiftleft(1L, int({numeric_key} & 63)))"
    return f"shiftright({numeric_key}, 6)", f"coalesce(bit_count({bitmap}), 0)"


def _build_rule_sql(table: Table) -> dict[str, str]:
    """Map each rule to SQL that counts its violations. As with SQL CHECK, a null result passes."""
    required = (table.key, *table.required)
    return {
        f"{table.key}_repeated": f"count({table.key}) - {_key_bitmap_sql(table)[1]}",
        **{f"{name}_null": f"count_if({name} IS NULL)" for name in required},
        **{rule: f"count_if(NOT ({check}))" for rule, check in table.checks.items()},
    }


def _count_table_violations(
    df: DataFrame, table: Table, scope: Sequence[str]
) -> DataFrame:
    """Count primary key, not-null and check constraint violations in a single scan."""
    map_args = ", ".join(
        f"'{rule}', {sql}" for rule, sql in _build_rule_sql(table).items()
    )
    buckets = df.groupBy(*scope, expr(_key_bitmap_sql(table)[0]))
    counts = buckets.agg(expr(f"map({map_args})").alias("counts"))
    return counts.select(explode("counts").alias("rule", "violations")).where(
        "violations > 0"
    )


def _count_orphan_keys(
    df: DataFrame, parents: dict[str, DataFrame], scope: Sequence[str]
) -> DataFrame:
    """Count the rows for each non-null foreign key missing from its parent, in a single scan.

    Partial aggregation reduces a hot key to one shuffled row per task. Each key column has its
    own grouping set, in which the other key columns are null.
    """

    def select_packed_keys(source_df: DataFrame, *keys: str) -> DataFrame:
        return pack_id_columns(
            source_df.select(*scope, *keys), *get_string_columns(source_df, keys)
        )

    grouping_sets = [[*scope, key] for key in parents]
    child_keys = select_packed_keys(df, *parents).withColumn("count", lit(1))
    parent_keys = [
        select_packed_keys(parents[key], key).withColumn("known", lit(True))
        for key in parents
    ]
    all_keys = union_all([child_keys, *parent_keys], allow_missing_columns=True)
    keys = all_keys.groupingSets(grouping_sets, *scope, *parents)
    keys = keys.agg(F.sum("count").alias("violations"), F.max("known").alias("known"))
    rule = coalesce(*(when(isnotnull(key), f"{key}_unknown") for key in parents))
    return keys.where(isnull("known")).select(rule.alias("rule"), "violations").dropna()


def enforce_constraints(check_results: DataFrame) -> None:
    """Raise ``ConstraintViolation`` if any rule has violations."""
    failed = check_results.where(col("violations") > 0).collect()
    if failed:
        raise ConstraintViolation(
            {(row.table_name, row.rule): row.violations for row in failed}
        )
