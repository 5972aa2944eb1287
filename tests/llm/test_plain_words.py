"""Test that the plain-word fast path, which calls the model directly, matches the full tokenizer."""

import json

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from starloom.llm.pieces import build_word_normalizer, resolve_tokenizer_path
from starloom.llm.queries import BPE_VOCABULARY
from starloom.llm.token_files import _build_library_encoder

TEXT = (
    "Plain WORDS, it's naïve e\u0301 ΟΔΟΣ x2 <|endoftext|> <|ENDOFTEXT|> swordsman "
    + " ".join(f"{char} a{char}B" for char in map(chr, range(1, 400)))
)


@pytest.mark.parametrize(
    "variant, form",
    [("as is", "plain"), ("cased", "Plain"), ("prefixed", None), ("added", None)],
)
def test_plain_word_fast_path_preserves_token_ids(variant, form):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(BPE_VOCABULARY)))
    if variant == "cased":
        tokenizer.normalizer = normalizers.NFC()
    if variant == "added":
        tokenizer.add_tokens(["words"])
    config = json.loads(tokenizer.to_str())
    config["pre_tokenizer"]["pretokenizers"][1]["add_prefix_space"] = (
        variant == "prefixed"
    )
    config_json = json.dumps(config)

    assert build_word_normalizer(config)("Plain") == form
    ids, _ = _build_library_encoder(config_json)(pa.array([TEXT]))
    assert (
        ids.tolist()
        == Tokenizer.from_str(config_json).encode(TEXT, add_special_tokens=False).ids
    )
