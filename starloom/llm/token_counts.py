"""Token counts for a SentencePiece BPE model, with a fast path for single-token words.

Two lookup tables are precomputed from the vocabulary alone:

- the vocabulary strings that encode to exactly one token in isolation;
- the adjacent byte pairs that occur in no token. No merge can span such a pair, so text is split
  there into pre-tokens that encode independently.

A pre-token found in the first table counts as one token. BPE merging only runs on the rest.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from starloom.llm.merging import merge_word
from starloom.llm.pieces import PIECE_SLICE_BYTES, PieceCache
from starloom.llm.ragged import to_binary_array, get_byte_buffers, row_sums
from starloom.llm.tasks import map_texts

# SentencePiece's whitespace marker. It is replaced with a plain space, which is a single byte.
_SPACE_MARKER = "▁"


class TokenCounter:
    """Count tokens using lookup tables precomputed from a SentencePiece model.

    Raises ``ValueError`` if BPE merging does not reproduce the model's token counts on its own
    vocabulary, as with a unigram model.
    """

    def __init__(self, path: str | Path):
        self._model = Path(path).read_bytes()
        model = SentencePieceProcessor(model_proto=self._model)
        token_ids = range(model.vocab_size())
        reserved_checks = model.is_control, model.is_unknown, model.is_byte
        self._ranks = {
            model.id_to_piece(token_id).replace(_SPACE_MARKER, " "): -model.get_score(
                token_id
            )
            for token_id in token_ids
            if not any(is_reserved(token_id) for is_reserved in reserved_checks)
        }
        self.whole_tokens = pa.array(
            [token for token in self._ranks if self._merged_count(token) == 1],
            pa.binary(),
        )
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = (
            False  # Never split before a UTF-8 continuation byte.
        )
        for token in map(str.encode, self._ranks):
            self._separable[list(token[:-1]), list(token[1:])] = False

        tokens = list(self._ranks)
        actual_counts = self._counter()(pa.array(tokens)).to_pylist()
        expected_counts = list(map(len, model.encode(tokens)))
        if actual_counts != expected_counts or not any(map(model.is_byte, token_ids)):
            raise ValueError(f"{path} is not a plain BPE model with byte fallback")

    def count(self, text: Column | str) -> Column:
        """Return the token count, excluding BOS and EOS tokens, or 0 for null or empty text.

        Control strings such as ``<s>`` are treated as plain text. This column function needs no
        shuffle, reads no other column, and processes each row independently, including duplicates.
        """
        return map_texts(text, self._counter, "long", PIECE_SLICE_BYTES)

    def _counter(self):
        normalize = SentencePieceProcessor(model_proto=self._model).normalize
        count_cache = PieceCache(lambda pieces: list(map(self._merged_count, pieces)))

        def count_tokens(texts: pa.Array) -> pa.Array:
            normalized = [
                normalize(text).replace(_SPACE_MARKER, " ")
                for text in texts.to_pylist()
            ]
            pre_tokens, offsets = self._pre_tokens(pa.array(normalized, pa.string()))
            encoded = pre_tokens.dictionary_encode()
            needs_merge = pc.invert(pc.is_in(encoded.dictionary, self.whole_tokens))
            counts = np.ones(len(encoded.dictionary), np.int64)
            counts[np.asarray(needs_merge)] = count_cache(
                encoded.dictionary.filter(needs_merge)
            )
            return pa.array(row_sums(counts[encoded.indices.to_numpy()], offsets))

        return count_tokens

    def _pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = get_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _merged_count(self, pre_token: str) -> int:
        """Count tokens after BPE merging. Out-of-vocabulary characters take one token per byte."""
        ranks = self._ranks
        parts = merge_word(
            list(pre_token), lambda pair, default: ranks.get(pair[0] + pair[1], default)
        )
        return sum(1 if part in ranks else len(part.encode()) for part in parts)
