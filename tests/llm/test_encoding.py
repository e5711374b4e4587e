"""Tests that the caching encoder, which tokenizes texts piece by piece, matches full-text tokenization."""

import json
import os
import random
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tidemark.llm import piece_memory
from tidemark.llm.encoding import CachingEncoder
from tidemark.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY

FRAGMENTS = [
    *"   \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u3000aZsdéΣİ\u0301\u0338😀09'.,!-/<=|",
    "'ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
    max_size=12,
)


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, BYTE_VOCABULARY])
def definition(request) -> str:
    return Path(os.environ["TOKENIZER_DIR"], request.param).read_text(encoding="utf-8")


def _assert_matches_tokenizer(
    encoder: CachingEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    tokens = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
    text_offset = 0
    for text, (start, end) in zip(texts, pairwise(tokens.bounds), strict=True):
        expected = tokenizer.encode(text, add_special_tokens=False)
        assert tokens.ids[start:end].tolist() == expected.ids, repr(text)
        if tokens.starts is not None:
            assert (
                list(
                    zip(
                        tokens.starts[start:end] - text_offset,
                        tokens.ends[start:end] - text_offset,
                    )
                )
                == expected.offsets
            )
        text_offset += len(text)


@pytest.mark.parametrize("with_spans", [False, True])
def test_encoder_matches_full_text_tokenization(definition, with_spans, monkeypatch):
    monkeypatch.setattr(piece_memory, "SLOT_BITS", 8)
    monkeypatch.setattr(piece_memory, "POOL_FIELDS", 3000)
    encoder = CachingEncoder(definition, with_spans)
    tokenizer = Tokenizer.from_str(definition)
    assert encoder.cuts_texts
    _assert_matches_tokenizer(
        encoder,
        tokenizer,
        [prose(random.Random(1), 3000), *(" x" + "y" * n for n in range(18, 28))],
    )
    _assert_matches_tokenizer(encoder, tokenizer, EDGE_CASE_TEXTS[1:])

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(TEXTS)
    def check(texts: list[str]) -> None:
        _assert_matches_tokenizer(encoder, tokenizer, texts)

    check()


def test_cross_word_normalizer_disables_text_splitting(definition):
    cross_word_normalizer = {
        "type": "Replace",
        "pattern": {"String": "o w"},
        "content": "x",
    }
    modified_definition = json.dumps(
        json.loads(definition) | {"normalizer": cross_word_normalizer}
    )
    encoder = CachingEncoder(modified_definition)
    assert not encoder.cuts_texts
    _assert_matches_tokenizer(
        encoder, Tokenizer.from_str(modified_definition), EDGE_CASE_TEXTS[1:]
    )


def test_special_tokens_can_be_encoded_as_plain_text(definition):
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    _assert_matches_tokenizer(
        CachingEncoder(definition, specials_as_text=True),
        tokenizer,
        EDGE_CASE_TEXTS[1:],
    )
