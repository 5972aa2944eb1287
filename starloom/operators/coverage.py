"""Greedy maximum coverage: select a limited number of sets to cover the most members."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    desc,
    explode,
)

from starloom.operators.keyed import exclude_ids
from starloom.scratch import materialize

SHORTLIST_SIZE = 256


def greedy_cover(
    members: DataFrame, k: int, shortlist_size: int = SHORTLIST_SIZE
) -> list[Row]:
    """Greedily select up to ``k`` sets by marginal gain, breaking ties by the smaller id.

    ``members`` is a materialized table of distinct ``set_id`` and ``member`` pairs. Returns the
    ``set_id`` and ``gain`` (number of newly covered members) of each selected set.

    Marginal gains never increase, which allows lazy evaluation (Minoux, 1978). Sets are selected
    from a shortlist of the largest ones, without shuffling members, while they outrank the best
    set outside it. All gains are then recomputed. The result is identical to recomputing every
    gain after each selection.
    """
    selected: list[Row] = []
    while candidates := _rank_by_gain(members).take(shortlist_size + 1):
        shortlist, excluded = candidates[:shortlist_size], candidates[shortlist_size:]
        shortlisted = members.where(
            col("set_id").isin([row.set_id for row in shortlist])
        )
        member_sets = shortlisted.groupBy("member").agg(
            collect_list("set_id").alias("sets")
        )
        member_sets = materialize(member_sets.select("sets"), "profiles")

        best = shortlist[0]
        while best and all(
            _candidate_sort_key(best) < _candidate_sort_key(other) for other in excluded
        ):
            selected.append(best)
            if len(selected) >= k:
                return selected[:k]
            member_sets = member_sets.where(~array_contains("sets", best.set_id))
            best = _rank_by_gain(
                member_sets.select(explode("sets").alias("set_id"))
            ).first()

        covered = members.where(col("set_id").isin([row.set_id for row in selected]))
        members = materialize(exclude_ids(members, covered, "member"), "uncovered")
    return selected


def _rank_by_gain(members: DataFrame) -> DataFrame:
    gains = members.groupBy("set_id").agg(count("*").alias("gain"))
    return gains.orderBy(desc("gain"), "set_id")


def _candidate_sort_key(candidate: Row) -> tuple:
    return -candidate.gain, candidate.set_id
