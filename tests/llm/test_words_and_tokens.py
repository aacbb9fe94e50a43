"""Test vectorised word splitting and token encoding against reference implementations."""

import os
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crustline.llm import tokens, workers
from crustline.llm.words import NON_ALPHANUMERIC, WHITESPACE, split_words
from tests.llm.support import (
    reference_token_ids,
    library_tokenizer,
    generate_text,
    words_of,
)

# Fragments that exercise edge cases at word and token boundaries.
FRAGMENTS = [
    *"aZ7.,!'_<|>é×ßЖ辛🍕²\x00\x1c\x85 ́  \t\n\r\v",
    *["  ", "\n\n", "'s", "'ll", "the", " the", "2024", "<|endoftext|>"],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
)


def load_encoder_from_file(path: str) -> tokens.Encoder:
    return tokens.load_encoder(Path(path).read_text(encoding="utf-8"))


@pytest.mark.parametrize(
    ("separators", "pattern"),
    [(WHITESPACE, r"[^ \t-\r]+"), (NON_ALPHANUMERIC, r"[0-9a-z\x80-\U0010ffff]+")],
    ids=["white space", "punctuation"],
)
@given(TEXTS)
@settings(deadline=None)
def test_split_words_matches_regex(separators, pattern, texts):
    words = split_words([text.encode() for text in texts], separators)
    flat_words = words.vocabulary.take(words.codes).cast(pa.large_string()).to_pylist()
    assert [flat_words[a:b] for a, b in pairwise(words.bounds)] == [
        words_of(t, pattern) for t in texts
    ]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    encoder = load_encoder_from_file(tokenizer_file)
    assert isinstance(encoder, tokens.ByteLevelEncoder) == request.param.startswith(
        "byte"
    )
    return encoder, library_tokenizer(tokenizer_file)


@given(TEXTS)
@settings(deadline=None, max_examples=400)
def test_ids_and_spans_match_reference_tokenizer(encoders, texts):
    encoder, reference_tokenizer = encoders
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False) for text in texts
    ]
    utf8_texts = [text.encode() for text in texts]
    ids, bounds = encoder.ids(utf8_texts)
    assert [ids[a:b].tolist() for a, b in pairwise(bounds)] == [e.ids for e in expected]
    assert encoder.counts(utf8_texts).tolist() == [len(e.ids) for e in expected]
    starts, ends, bounds = encoder.spans(utf8_texts)
    spans = [list(zip(starts[a:b], ends[a:b])) for a, b in pairwise(bounds)]
    assert spans == [e.offsets for e in expected]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_PIECES", 100)
    monkeypatch.setattr(tokens, "PIECES_PER_CALL", 16)
    encoder = load_encoder_from_file(tokens.default_tokenizer_path())
    for seed in (1, 2, 1, 3):
        text = generate_text(seed, 300)
        assert encoder.ids([text.encode()])[0].tolist() == reference_token_ids(text)
        assert len(encoder.known) < 500


def test_chunking_never_splits_a_text(monkeypatch):
    monkeypatch.setattr(workers, "CHUNK_BYTES", 4)
    chunks = list(workers.iter_utf8_chunks(pa.array(["ab", None, "cdefgh", "i"])))
    assert chunks == [(slice(0, 3), [b"ab", b"", b"cdefgh"]), (slice(3, 4), [b"i"])]
