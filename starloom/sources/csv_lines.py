"""Assemble multiline CSV records from files that are split across tasks.

Whether a line starts inside or outside a quoted field depends on the preceding lines, so each split
is evaluated for both start states. One summary row per split is then used to resolve its actual
start state and the number of records completed before it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    is_valid_utf8,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from starloom.functions import csv_text
from starloom.operators.joins import lookup
from starloom.scratch import materialize

# Whether a range of lines ends inside quotes, given that it starts outside or inside them.
_QUOTE_STATE_COLUMNS = ("from_outside", "from_inside")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read undecoded, LF-delimited lines with their ``file``, ``split`` and sort key ``place``."""
    return spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        "_metadata.file_size",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("line"),
    )


def line_size() -> Column:
    return octet_length("line") + 1


def ends_with_lf(total_line_bytes: Column) -> Column:
    """Return whether the file ends with an LF.

    Without one, the file is 1 byte smaller than ``total_line_bytes``, or 2 bytes larger if it has a
    byte order mark.
    """
    return ~(col("file_size") - total_line_bytes).isin(-1, 2)


def assemble_records(lines_df: DataFrame) -> DataFrame:
    """Assemble decoded records without line endings, with a zero-based ``record_no`` per file.

    A record with an unclosed quote would span the rest of the file, so it is replaced with a
    single quote character, which still parses as malformed.
    """
    running_window = Window.partitionBy("file", "split").orderBy("place")
    for starts_in_quotes, name in enumerate(_QUOTE_STATE_COLUMNS):
        lines_df = lines_df.withColumn(
            name, csv_text.ends_in_quotes(col("line"), bool(starts_in_quotes))
        )
    record_counts = {
        f"ends_{name}": count_if(~col(name)).over(running_window)
        for name in _QUOTE_STATE_COLUMNS
    }
    lines_df = materialize(
        _accumulate_quote_states(lines_df, running_window).withColumns(record_counts),
        "lines",
    )

    enriched_df = lookup(
        lines_df,
        materialize(_compute_split_metadata(lines_df), "splits"),
        ["file", "split"],
    )
    ends_record = ~_select_by_start_state("{}")
    record_no = (
        col("records_before")
        + _select_by_start_state("ends_{}")
        - ends_record.cast("int")
    )
    enriched_df = enriched_df.withColumn("record_no", record_no)
    is_closed = col("record_no") < col("records")
    latin1_line = decode(col("line").cast("binary"), "ISO-8859-1")
    line = when(col("utf8"), col("line")).otherwise(latin1_line).alias("line")
    sorted_lines = sort_array(
        collect_list(when(is_closed, struct("split", "place", line)))
    )
    has_line_ending = col("all_end_with_lf") | (col("record_no") < col("records") - 1)
    records_df = enriched_df.groupBy(
        "file", "record_no", "records", "all_end_with_lf"
    ).agg(array_join(sorted_lines["line"], "\n").alias("text"))
    text_without_cr = csv_text.strip_line_ending(concat("text", lit("\n")))
    record = (
        when(~is_closed, '"')
        .when(has_line_ending, text_without_cr)
        .otherwise(col("text"))
    )
    return records_df.select("file", "record_no", record.alias("record"))


def _accumulate_quote_states(df: DataFrame, running_window: WindowSpec) -> DataFrame:
    """Replace the per-row ``_QUOTE_STATE_COLUMNS`` with cumulative states over the window.

    Each row preserves the state, toggles it, or resets it to a fixed value. The cumulative state is
    the last reset value (or the initial state), with all subsequent toggles applied.
    """
    from_outside, from_inside = map(col, _QUOTE_STATE_COLUMNS)
    df = df.withColumn(
        "flipped", count_if(from_outside & ~from_inside).over(running_window) % 2 == 1
    )
    flipped = col("flipped")
    last_reset = last(
        when(from_outside == from_inside, from_outside != flipped), True
    ).over(running_window)
    end_states = (
        coalesce(last_reset, lit(initial_state)) != flipped
        for initial_state in (False, True)
    )
    return df.withColumns(dict(zip(_QUOTE_STATE_COLUMNS, end_states))).drop("flipped")


def _select_by_start_state(name_template: str) -> Column:
    from_outside, from_inside = (
        col(name_template.format(state)) for state in _QUOTE_STATE_COLUMNS
    )
    return when(col("begins_inside"), from_inside).otherwise(from_outside)


def _compute_split_metadata(lines_df: DataFrame) -> DataFrame:
    """Compute each split's start state, record offset and file-level metadata.

    Lines are aggregated first, so the window functions process only one row per split.
    """
    splits_df = lines_df.groupBy("file", "file_size", "split").agg(
        *(max_by(name, "place").alias(name) for name in _QUOTE_STATE_COLUMNS),
        *(F.max(f"ends_{name}").alias(f"ends_{name}") for name in _QUOTE_STATE_COLUMNS),
        bool_and(is_valid_utf8("line")).alias("utf8"),
        F.sum(line_size()).alias("size"),
    )
    file_window = Window.partitionBy("file")
    running_window = file_window.orderBy("split")
    starts_in_quotes = lag("from_outside", default=False).over(running_window)
    record_count = _select_by_start_state("ends_{}")
    has_unclosed_quote = max_by("from_outside", "split").over(file_window)
    splits_df = _accumulate_quote_states(splits_df, running_window).withColumn(
        "begins_inside", starts_in_quotes
    )
    return splits_df.select(
        "file",
        "split",
        "begins_inside",
        (F.sum(record_count).over(running_window) - record_count).alias(
            "records_before"
        ),
        F.sum(record_count).over(file_window).alias("records"),
        bool_and("utf8").over(file_window).alias("utf8"),
        (ends_with_lf(F.sum("size").over(file_window)) | has_unclosed_quote).alias(
            "all_end_with_lf"
        ),
    )
