"""Byte-pair encoding (BPE) of one word: merge the lowest-ranked pair first, leftmost on ties."""

import heapq
import math
from collections.abc import Callable

NO_MERGE = math.inf
# Repeatedly scanning for the minimum rank is quadratic, so longer words use a heap instead.
SHORT_WORD = 128

RankFunction = Callable[[tuple[str, str], float], float]


def merge_word(parts: list[str], rank_fn: RankFunction) -> list[str]:
    """Apply BPE merges to a word's symbols. ``rank_fn(pair, NO_MERGE)`` behaves like ``dict.get``.

    ``ranks[i]`` is the merge rank of parts ``i`` and ``i + 1``. Each step scans that contiguous
    array for its minimum, merges the pair and updates the two neighbouring ranks.
    """
    if len(parts) > SHORT_WORD:
        return _merge_long_word(parts, rank_fn)
    ranks = [rank_fn(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
    while ranks and (min_rank := min(ranks)) != NO_MERGE:
        i = ranks.index(min_rank)
        merged = parts[i] = parts[i] + parts.pop(i + 1)
        del ranks[i]
        if i > 0:
            ranks[i - 1] = rank_fn((parts[i - 1], merged), NO_MERGE)
        if i < len(ranks):
            ranks[i] = rank_fn((merged, parts[i + 1]), NO_MERGE)
    return parts


def _merge_long_word(parts: list[str], rank_fn: RankFunction) -> list[str]:
    """Apply the same merges as ``merge_word``, in the same order, using a heap and a linked list.

    The right part of each merged pair stays in place as an empty-string tombstone and is skipped.
    """
    end = len(parts)
    next_idx = list(range(1, end + 1))
    prev_idx = list(range(-1, end))

    def rank_at(i: int) -> float:
        has_pair = i >= 0 and parts[i] and next_idx[i] < end
        return (
            rank_fn((parts[i], parts[next_idx[i]]), NO_MERGE) if has_pair else NO_MERGE
        )

    heap = sorted((rank_at(i), i) for i in range(end))
    while heap[0][0] != NO_MERGE:
        min_rank, i = heapq.heappop(heap)
        if min_rank == rank_at(i):
            right = next_idx[i]
            parts[i], parts[right] = parts[i] + parts[right], ""
            next_idx[i], prev_idx[next_idx[right]] = next_idx[right], i
            for neighbour in (prev_idx[i], i):
                if (new_rank := rank_at(neighbour)) != NO_MERGE:
                    heapq.heappush(heap, (new_rank, neighbour))
    return [part for part in parts if part]
