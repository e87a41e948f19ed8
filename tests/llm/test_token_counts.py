"""Tests that token counts match the unigram model of the `tokenizers` library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tallygrove.llm.queries import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    get_tokenizer_path,
)
from tallygrove.llm.token_counts import (
    ViterbiTokenCounter,
    UnigramVocabulary,
    count_tokens,
)
from tests.llm.support import ROWS, create_documents_df
from tests.support import assert_rows_equal


def build_reference_tokenizer(scores, byte_fallback):
    byte_tokens = [(f"<0x{byte:02X}>", 0.0) for byte in range(256) if byte_fallback]
    vocabulary = [("<unk>", 0.0), *byte_tokens, *scores.items()]
    tokenizer = Tokenizer(
        models.Unigram(vocabulary, unk_id=0, byte_fallback=byte_fallback)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return tokenizer


@settings(max_examples=500, deadline=None, database=None)
@given(
    # A small alphabet and integer scores make ties common.
    scores=st.dictionaries(
        st.text("▁abé", min_size=1, max_size=3),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    texts=st.lists(st.text("aabbé ▁\n\U0001f600", max_size=20), min_size=1, max_size=5),
    byte_fallback=st.booleans(),
)
def test_counts_match_reference_for_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    tokenizer = build_reference_tokenizer(scores, byte_fallback)
    counts = ViterbiTokenCounter(scores, byte_fallback).count_texts(pa.array(texts))
    assert counts.to_pylist() == [len(tokenizer.encode(text)) for text in texts]


def test_tie_break_prefers_longer_last_token_over_fewer_tokens():
    scores = {"a": -1.0, "b": -1.0, "cd": -1.0, "abc": -2.0, "d": -1.0}
    assert ViterbiTokenCounter(scores, False).count_word("abcd") == len(
        ["a", "b", "cd"]
    )


def test_counts_match_reference_for_pretrained_vocabulary(spark):
    vocabulary = UnigramVocabulary.load(get_tokenizer_path(COUNTING_TOKENIZER))
    tokenizer = build_reference_tokenizer(vocabulary.scores, vocabulary.byte_fallback)
    expected = [
        (i, len((t or "").encode()), len(tokenizer.encode(t or ""))) for i, t in ROWS
    ]
    assert_rows_equal(
        count_tokens(create_documents_df(spark, ROWS), vocabulary), expected
    )
    assert_rows_equal(count_tokens(create_documents_df(spark, []), vocabulary), [])


def test_load_accepts_unigram_json_and_rejects_bpe(tmp_path):
    build_reference_tokenizer({"▁a": -1.5}, False).save(
        path := str(tmp_path / "tokenizer.json")
    )
    assert UnigramVocabulary.load(path).scores["▁a"] == -1.5
    with pytest.raises(ValueError, match="BPE"):
        UnigramVocabulary.load(get_tokenizer_path(PACKING_TOKENIZER))
