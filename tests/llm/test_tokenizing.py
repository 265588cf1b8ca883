"""Tests that word-by-word encoding produces the same token ids as the reference tokenizer."""

from __future__ import annotations

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from crewledger.llm.tokenizing import BYTE_BPE, WORD_BPE, CachingEncoder, tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS

FRAGMENTS = [
    *" \t\n\r\v\x1c\x85\xa0 ᠎    　́",
    *"aZé日Σİ7.,!'-",
    *("'s", "'ll", " the", "<|endoftext|>", "\U0001f600"),
]
TRICKY_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def forgetful_encoder(name: str) -> CachingEncoder:
    return CachingEncoder(
        Path(tokenizer_path(name)).read_text(encoding="utf-8"), memo_bytes=2000
    )


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(max_examples=400, deadline=None, database=None)
@given(texts=st.lists(TRICKY_TEXT | st.text(max_size=20), max_size=5))
@example(texts=[text or "" for text in EDGE_CASE_TEXTS])
def test_caching_encoder_matches_full_text_tokenization(name, texts):
    token_ids, offsets = forgetful_encoder(name).encode(
        pa.array(texts, pa.string()), end_id=1
    )
    actual = [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets)[1:-1]]
    assert actual == [[*reference_token_ids(name, text), 1] for text in texts]


def test_rejects_context_dependent_tokenizer():
    modified_tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    modified_tokenizer.normalizer = normalizers.Prepend("_")
    with pytest.raises(ValueError, match="context"):
        CachingEncoder(modified_tokenizer.to_str())
