"""Exact Jaccard similarity join by prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006).

Two sufficiently similar sets must share a member of their prefixes, i.e. their least frequent
members. Candidates are generated from prefixes only, so very frequent members produce no pairs.
Sets are represented as ``(set_id, member)`` rows throughout, regardless of size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from starloom.operators.joins import KeySource, lookup, prefilter_by_batch_keys
from starloom.scratch import materialize

# Fraction of the longest allowed suffix that is actually trimmed. The margin requires a pair to
# share several rare members, not just one, before it is verified.
_TRIM_FACTOR = 0.85
# A member of more sets than this is a hub (hot key) and would pair all of them. Hubs are trimmed
# without the margin, individually even if their frequencies tie. Remaining hubs use a salted join.
HUB_SPREAD = 256
# Approximate maximum number of prefix matches per task. The size filter drops most of them early.
MATCHES_PER_TASK = 8_000_000
_TIE_BITS = 20
_NO_CUTOFF = 2**63 - 1


def find_similar_sets(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Find all pairs of sets with at least ``min_size`` members and similarity >= ``threshold``.

    ``members`` must contain distinct ``(set_id, member)`` rows. The result has ``set_a < set_b``,
    ``size_a``, ``size_b`` and ``similarity``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], not {threshold}")
    members = _with_frequency_rank(materialize(members, "members"))
    sets = materialize(
        _compute_prefix_cutoffs(members, threshold).where(col("size") >= min_size),
        "sets",
    )
    matches = _find_prefix_matches(
        materialize(lookup(members, sets, "set_id"), "cut-sets"), threshold
    )
    candidates = materialize(_candidates(matches, threshold), "candidates")
    candidates = materialize(
        _filter_by_upper_bound(candidates, sets, threshold), "candidates"
    )

    def get_candidate_members(side: str) -> DataFrame:
        return prefilter_by_batch_keys(
            members.select(col("set_id").alias(side), "member"), candidates, side
        )

    small_members = _join_in_blocks(
        candidates, get_candidate_members("small"), "small", "large"
    )
    shared = small_members.join(
        get_candidate_members("large"), ["large", "member"], "left_semi"
    )
    overlaps = shared.groupBy(*candidates.columns).count()
    small, large = (
        struct(col(side).alias("id"), col(f"{side}_size").alias("size"))
        for side in ("small", "large")
    )
    a = least(small, large)
    b = greatest(small, large)
    return overlaps.select(
        a["id"].alias("set_a"),
        b["id"].alias("set_b"),
        a["size"].alias("size_a"),
        b["size"].alias("size_b"),
        _jaccard(col("count")).alias("similarity"),
    ).where(col("similarity") >= threshold)


def _jaccard(overlap: Column) -> Column:
    return overlap / (col("small_size") + col("large_size") - overlap)


def _join_in_blocks(
    left: DataFrame, right: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Run a salted many-to-many join that splits each hot key's ``left`` rows into blocks."""
    block_counts = left.groupBy(key).agg(ceil(count("*") / HUB_SPREAD).alias("blocks"))
    block_counts = materialize(block_counts.where("blocks > 1"), "blocks")
    num_blocks = coalesce("blocks", lit(1))
    salted_left, replicated_right = (
        lookup(side, block_counts, key, "left").withColumn("block", salt).drop("blocks")
        for side, salt in (
            (left, pmod(xxhash64(salt_by), num_blocks)),
            (right, explode(sequence(lit(0), num_blocks - 1))),
        )
    )
    return salted_left.join(replicated_right, [key, "block"]).drop("block")


def _with_frequency_rank(members: DataFrame) -> DataFrame:
    """Encode each member as a numeric id and ``rank`` it by the number of sets containing it."""
    freqs = members.groupBy("member").agg(count("*").alias("spread"))
    freqs = materialize(
        freqs.withColumn("number", monotonically_increasing_id()), "spreads"
    )
    tie_break = when(
        col("spread") > HUB_SPREAD, pmod(xxhash64("number"), 1 << _TIE_BITS)
    )
    rank = (shiftleft("spread", _TIE_BITS) + zeroifnull(tie_break)).alias("rank")
    encoded = lookup(members, freqs, "member")
    return materialize(
        encoded.select("set_id", col("number").alias("member"), rank), "sets"
    )


def _compute_prefix_cutoffs(members: DataFrame, threshold: float) -> DataFrame:
    """Compute each set's cutoff rank and suffix length as the small and large side of a pair.

    Members at or above the cutoff are trimmed. A pair at threshold t shares at least 2t / (1 + t)
    of its smaller set and t of its larger set, so trimming less cannot remove all shared members.
    """
    min_overlap_ratios = {"small": 2 * threshold / (1 + threshold), "large": threshold}
    set_window = Window.partitionBy("set_id")
    histogram = (
        members.groupBy("set_id", "rank")
        .count()
        .withColumns(
            {
                "size": F.sum("count").over(set_window),
                "as_common": F.sum("count").over(set_window.orderBy(desc("rank"))),
            }
        )
    )
    agg_exprs = []
    trim_factor = when(shiftright("rank", _TIE_BITS) > HUB_SPREAD, 1 - 1e-9).otherwise(
        _TRIM_FACTOR
    )
    for side, ratio in min_overlap_ratios.items():
        in_suffix = col("as_common") < col("size") * ratio * trim_factor
        agg_exprs += [
            F.min(when(in_suffix, col("rank")).otherwise(_NO_CUTOFF)).alias(
                f"{side}_cut"
            ),
            F.max(when(in_suffix, col("as_common")).otherwise(0)).alias(
                f"{side}_left_out"
            ),
        ]
    return histogram.groupBy("set_id", "size").agg(*agg_exprs)


def _find_prefix_matches(members: DataFrame, threshold: float) -> DataFrame:
    """Return one row per member shared by the prefixes of two sets, partitioned by pair.

    A pair with fewer than ``needed`` matches cannot reach the threshold. Nearly all pairs match
    only once, so map-side aggregation would use memory without reducing the shuffle.
    """
    small, large = (
        members.where(col("rank") < col(f"{side}_cut")).select(
            "member",
            col("set_id").alias(side),
            col("size").alias(f"{side}_size"),
            f"{side}_cut",
            f"{side}_left_out",
        )
        for side in ("small", "large")
    )
    overlap_ratio = threshold / (1 + threshold) * (1 - 1e-9)
    min_overlap = ceil((col("small_size") + col("large_size")) * overlap_ratio)
    equal_size_overlap = ceil(2 * col("small_size") * overlap_ratio)
    # The second bound is usually lower. It is constant per set, so it compresses to almost nothing.
    min_matches = least(
        min_overlap - _max_uncounted_overlap(),
        equal_size_overlap - col("small_left_out"),
    )
    matches = _join_in_blocks(small, large, "member", "small").select(
        "small", "small_size", min_matches.alias("needed"), "large", "large_size"
    )

    fanout = least(shiftright("rank", _TIE_BITS), lit(HUB_SPREAD))
    estimated_rows = (
        members.where(col("rank") < col("small_cut")).agg(F.sum(fanout)).first()[0]
    )
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, (estimated_rows or 0) // MATCHES_PER_TASK + 1)
    # Colocate a small set's matches so they compress well. Salt large sets to avoid skew.
    salt = pmod(xxhash64("large"), ceil(col("small_size") / HUB_SPREAD))
    return matches.select(salt.alias("part"), "*").repartition(
        num_partitions, "part", "small"
    )


def _candidates(meetings: DataFrame, threshold: float) -> DataFrame:
    """Return pairs with compatible sizes and enough prefix matches, with their match ``count``."""
    small_size = col("small_size")
    large_size = col("large_size")
    is_ordered = (small_size < large_size) | (
        (small_size == large_size) & (col("small") < col("large"))
    )
    meetings = meetings.where(is_ordered & (small_size / large_size >= threshold))
    pairs = meetings.groupBy("part", "small", "small_size", "needed", "large").count()
    return pairs.where(col("count") >= col("needed")).select("small", "large", "count")


def _max_uncounted_overlap() -> Column:
    """Return an upper bound on the number of shared members missed by prefix matching.

    All of them are in the suffix of the set with the lower cutoff.
    """
    small_is_lower = col("small_cut") <= col("large_cut")
    return when(small_is_lower, col("small_left_out")).otherwise(col("large_left_out"))


def _filter_by_upper_bound(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep the pairs that would reach the threshold if every trimmed member were also shared."""
    pairs = candidates
    key_source = KeySource(candidates, "small", "large")
    for side in ("small", "large"):
        set_stats = sets.withColumnsRenamed({"set_id": side, "size": f"{side}_size"})
        set_stats = set_stats.select(
            side, f"{side}_size", f"{side}_cut", f"{side}_left_out"
        )
        pairs = lookup(pairs, set_stats, side, key_source=key_source)
    max_overlap = least(col("count") + _max_uncounted_overlap(), "small_size")
    filtered_pairs = pairs.where(_jaccard(max_overlap) >= threshold)
    return filtered_pairs.select("small", "large", "small_size", "large_size")
