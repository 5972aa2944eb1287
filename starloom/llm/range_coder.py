"""An adaptive context-mixing range coder for token ids.

The probability of the next id mixes three predictions:

- order 0, the frequencies of the ids seen so far;
- order 1, the id predicted from the previous id;
- order 2, the id predicted from the previous two ids.

Their weights are learned while coding, separately for each combination of the two contexts'
confidence and agreement. The mixture drives a 64-bit range coder (Martin, 1979).

A sequence is split into lanes that share one model and advance in lockstep, so each step is a few
vectorized operations. All arithmetic is on integers, so the output is the same on every machine.
"""

import numpy as np

from starloom.llm.ragged import lengths_to_offsets, expand_spans

MAX_ALPHABET = 1 << 19
STEPS = 512

_FREQUENCY_BITS = 20
_WEIGHT_BITS = 8
_TOTAL_BITS = _FREQUENCY_BITS + _WEIGHT_BITS
_CONTEXT_BITS = 19
_CONTEXT_MULTIPLIER = 0x2545F491
_CONFIDENCE_LEVELS = 4
# The model's tables are rebuilt after steps 1, 2, 4 and so on, and then at this interval.
_REFRESH_INTERVAL = 64
_WORD = np.uint64(1 << 32)


def compress(ids: np.ndarray, alphabet_size: int) -> bytes:
    """Encode ids below ``alphabet_size`` as per-lane word counts followed by the 32-bit words."""
    n_lanes, n_steps = _get_lane_shape(len(ids))
    grid = np.zeros(n_lanes * n_steps, np.int32)
    grid[: len(ids)] = ids
    model = _MixtureModel(alphabet_size, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, np.iinfo(np.uint64).max)
    # Each lane writes at most one word per step, plus one when it is flushed.
    words = np.zeros(n_lanes * (n_steps + 1), "<u4")
    lane_starts = np.arange(n_lanes) * (n_steps + 1)
    cursor = lane_starts.copy()

    def add_with_carry(amount: np.ndarray) -> None:
        np.add(low, amount, out=low)
        carry_indices = cursor[np.flatnonzero(low < amount)] - 1
        while len(carry_indices):
            words[carry_indices] += 1
            carry_indices = carry_indices[words[carry_indices] == 0] - 1

    for column in np.ascontiguousarray(grid.reshape(n_lanes, n_steps).T):
        symbols = column.astype(np.int64)
        model.predict()
        cum_freq, freq = model.interval(symbols)
        unit = width >> _TOTAL_BITS
        add_with_carry(unit * cum_freq)
        width = unit * freq
        renorm_lanes = np.flatnonzero(width < _WORD)
        words[cursor[renorm_lanes]] = low[renorm_lanes] >> 32
        cursor[renorm_lanes] += 1
        low[renorm_lanes] <<= 32
        width[renorm_lanes] <<= 32
        model.update(symbols)

    # The first multiple of 2**32 in the final range needs just one word; the zeros are implied.
    add_with_carry(np.full(n_lanes, _WORD - 1))
    words[cursor] = low >> 32
    lengths = cursor + 1 - lane_starts
    return (
        lengths.astype("<u2").tobytes()
        + words[expand_spans(lane_starts, lengths)].tobytes()
    )


def decompress(payload: bytes, count: int, alphabet_size: int) -> np.ndarray:
    """Decode the ``count`` ids from a payload produced by ``compress``."""
    n_lanes, n_steps = _get_lane_shape(count)
    offsets = lengths_to_offsets(np.frombuffer(payload, "<u2", n_lanes))
    words = np.insert(np.frombuffer(payload, "<u4", offset=2 * n_lanes), offsets[1:], 0)
    cursor = offsets[:-1] + np.arange(n_lanes)
    code = words[cursor].astype(np.uint64) << 32 | words[cursor + 1]
    cursor += 2
    model = _MixtureModel(alphabet_size, n_lanes)
    width = np.full(n_lanes, np.iinfo(np.uint64).max)
    grid = np.empty((n_steps, n_lanes), np.int32)

    for column in grid:
        model.predict()
        unit = width >> _TOTAL_BITS
        column[:] = symbols = model.symbol_at((code // unit).view(np.int64))
        cum_freq, freq = model.interval(symbols)
        code -= unit * cum_freq
        width = unit * freq
        renorm_lanes = np.flatnonzero(width < _WORD)
        code[renorm_lanes] = code[renorm_lanes] << 32 | words[cursor[renorm_lanes]]
        cursor[renorm_lanes] += 1
        width[renorm_lanes] <<= 32
        model.update(symbols)
    return grid.T.ravel()[:count]


def _get_lane_shape(count: int) -> tuple[int, int]:
    n_lanes = max(1, -(-count // STEPS))
    return n_lanes, -(-count // n_lanes)


class _ContextPredictor:
    """Predicts one id per context by majority vote, using a saturating confidence counter."""

    # Counter deltas, indexed by whether the prediction was correct and by the counter's value.
    _VOTE = np.array([[0, -1, -1, -1], [1, 1, 1, 0]]).ravel()

    def __init__(self, n_contexts: int):
        self._entries = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts, self._entry = contexts, self._entries.take(contexts).astype(
            np.int64
        )
        self.symbol, self.confidence = self._entry >> 2, self._entry & 3

    def update(self, symbols: np.ndarray, hit: np.ndarray) -> None:
        state = self.confidence + hit * _CONFIDENCE_LEVELS
        entries = np.where(
            state == 0, symbols << 2, self._entry + self._VOTE.take(state)
        )
        # Unlike indexed assignment, put() guarantees last-write-wins when lanes share a context.
        self._entries.put(self._contexts, entries)


class _MixtureModel:
    """Per-lane mixture distribution: order 0 plus a point mass (spike) at each predicted id."""

    def __init__(self, alphabet_size: int, n_lanes: int):
        self._counts = np.zeros(alphabet_size, np.int64)
        self._first = _ContextPredictor(alphabet_size)
        self._second = _ContextPredictor(1 << _CONTEXT_BITS)
        # Hit counts per mixer context: neither order, order 1 only, order 2 only, and both. Each
        # order's count is initialized to its confidence, which acts as a prior.
        mixer_contexts = np.ndindex(_CONFIDENCE_LEVELS, _CONFIDENCE_LEVELS, 2)
        self._outcomes = np.array(
            [
                (0, confidence1, confidence2, 0)
                for confidence1, confidence2, _ in mixer_contexts
            ]
        )
        self._last = self._before_last = np.zeros(n_lanes, np.int64)
        self._new_symbols = []
        self._new_outcomes = []
        self._steps = 0
        self._refresh()

    def predict(self) -> None:
        order1, order2 = self._first, self._second
        order1.predict(self._last)
        context_hash = (self._before_last * _CONTEXT_MULTIPLIER >> 8) + self._last
        order2.predict(context_hash & (1 << _CONTEXT_BITS) - 1)
        confidence = order1.confidence * _CONFIDENCE_LEVELS + order2.confidence
        self._situation = 2 * confidence + (order1.symbol == order2.symbol)
        self._weight, self._spike1, self._spike2 = self._weights.take(
            self._situation, axis=1
        )

    def interval(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative frequency below each symbol and its own, out of ``2**_TOTAL_BITS``."""
        pred1 = self._first.symbol
        pred2 = self._second.symbol
        cum_freq = self._weight * self._cumulative.take(symbols)
        cum_freq += self._spike1 * (pred1 < symbols) + self._spike2 * (pred2 < symbols)
        freq = self._weight * self._frequency.take(symbols)
        freq += self._spike1 * (pred1 == symbols) + self._spike2 * (pred2 == symbols)
        return cum_freq.view(np.uint64), freq.view(np.uint64)

    def symbol_at(self, mass: np.ndarray) -> np.ndarray:
        """Find the symbols whose intervals contain ``mass``: subtract the spikes, then use order 0."""
        if self._symbol_of_slot is None:
            symbols = np.arange(
                len(self._counts), dtype=np.min_scalar_type(len(self._counts))
            )
            self._symbol_of_slot = symbols.repeat(self._frequency)
        pred1 = self._first.symbol
        pred2 = self._second.symbol
        start1 = self._weight * self._cumulative.take(pred1) + self._spike2 * (
            pred2 < pred1
        )
        start2 = self._weight * self._cumulative.take(pred2) + self._spike1 * (
            pred1 <= pred2
        )
        spike_mass = np.minimum(np.maximum(mass - start1, 0), self._spike1)
        spike_mass += np.minimum(np.maximum(mass - start2, 0), self._spike2)
        return self._symbol_of_slot.take((mass - spike_mass) // self._weight).astype(
            np.int64
        )

    def update(self, symbols: np.ndarray) -> None:
        hit1 = self._first.symbol == symbols
        hit2 = self._second.symbol == symbols
        self._first.update(symbols, hit1)
        self._second.update(symbols, hit2)
        self._before_last, self._last = self._last, symbols
        self._new_symbols.append(symbols)
        self._new_outcomes.append(
            4 * self._situation + (hit1 + 2 * hit2.view(np.uint8))
        )
        self._steps += 1
        if self._steps.bit_count() == 1 or self._steps % _REFRESH_INTERVAL == 0:
            self._refresh()

    def _refresh(self) -> None:
        for counts, pending in (self._counts, self._new_symbols), (
            self._outcomes,
            self._new_outcomes,
        ):
            if pending:
                increments = np.bincount(np.concatenate(pending), minlength=counts.size)
                counts += increments.reshape(counts.shape)
                pending.clear()

        self._frequency = _normalize_counts(16 * self._counts + 1, 1 << _FREQUENCY_BITS)
        self._cumulative, self._symbol_of_slot = (
            lengths_to_offsets(self._frequency),
            None,
        )

        _, order1_only, order2_only, both = self._outcomes.T
        hits = np.array([order1_only, order2_only + both])
        spikes = (hits << _WEIGHT_BITS) // (self._outcomes.sum(axis=1) + 1)
        self._weights = np.vstack(
            [(1 << _WEIGHT_BITS) - spikes.sum(0), spikes << _FREQUENCY_BITS]
        )


def _normalize_counts(counts: np.ndarray, total: int) -> np.ndarray:
    """Scale ``counts`` to approximately proportional positive integers that sum to ``total``."""
    frequencies = counts * (total - len(counts)) // counts.sum() + 1
    frequencies[counts.argmax()] += total - frequencies.sum()
    return frequencies
