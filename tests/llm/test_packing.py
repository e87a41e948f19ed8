"""Tests for Hilbert curve sequence packing, verified by an exact round trip to the token IDs."""

from itertools import chain, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallygrove.llm.packing import (
    DocumentEncoder,
    assemble_sequences,
    compute_hilbert_keys,
    pack_documents,
)
from tallygrove.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from tests.llm.support import ROWS, create_documents_df, generate_text
from tests.support import assert_rows_equal

WORD_TOKENIZER = get_tokenizer_path(PACKING_TOKENIZER)


def collect_in_stream_order(packed_df):
    return sorted(
        packed_df.collect(), key=lambda chunk: (chunk.sequence_id, chunk.offset)
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_packed_sequences_round_trip_every_document(spark, many_partitions, name):
    rows = [*ROWS, (9, "It's we'LL go?!.. a.b,c x<|endoftext|>y. 12.5 ́a ΟΔΟΣ.")]
    packed_df = pack_documents(
        create_documents_df(spark, rows),
        get_tokenizer_path(name),
        1,
        sequence_length=100,
    )
    chunks = collect_in_stream_order(packed_df)
    reconstructed = []
    position = 0
    for chunk in chunks:
        if chunk.start == 0:
            reconstructed.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.doc_id, chunk.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        assert (chunk.sequence_id, chunk.offset) == divmod(position, 100)
        assert 0 < chunk.length == len(chunk.token_ids) // 4 <= 100 - chunk.offset
        reconstructed[-1][2].extend(np.frombuffer(chunk.token_ids, "<u4").tolist())
        position += chunk.length

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    assert_rows_equal(
        reconstructed,
        [(row[0], len(ids), ids) for row, ids in zip(rows, expected_ids, strict=True)],
    )
    assert all(a.curve_key <= b.curve_key for a, b in pairwise(chunks))
    sequences = sorted(
        assemble_sequences(packed_df).collect(), key=lambda row: row.sequence_id
    )
    assert b"".join(s.token_ids for s in sequences) == b"".join(
        chunk.token_ids for chunk in chunks
    )
    assert list(chain(*(s.doc_ids for s in sequences))) == [
        chunk.doc_id for chunk in chunks
    ]


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer = Tokenizer.from_file(WORD_TOKENIZER)
    encoder = DocumentEncoder(tokenizer.to_str(), end_id=1)
    edge_cases = [
        *"aJsSİΣé1'.,!# \n\u030c\u00a0\u0958",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]

    @settings(max_examples=500, deadline=None, database=None)
    @given(
        st.lists(
            st.text() | st.lists(st.sampled_from(edge_cases)).map("".join), min_size=1
        )
    )
    def assert_matches_tokenizer(texts):
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected

    assert_matches_tokenizer()


def test_packing_clusters_documents_by_topic_regardless_of_partitioning(spark):
    vowel_maps = [
        str.maketrans("aeiou", vowels) for vowels in ("aeiou", "yxqqy", "αειου")
    ]
    docs_df = create_documents_df(
        spark,
        [(i, generate_text(i, 400).translate(vowel_maps[i % 3])) for i in range(60)],
    )
    input_dfs = docs_df, docs_df.coalesce(1)
    chunks, coalesced_chunks = (
        collect_in_stream_order(pack_documents(df, WORD_TOKENIZER, 1))
        for df in input_dfs
    )
    assert chunks == coalesced_chunks
    topics = [chunk.doc_id % 3 for chunk in chunks if chunk.start == 0]
    assert sum(a != b for a, b in pairwise(topics)) < 10


def test_empty_input_produces_no_chunks(spark):
    assert_rows_equal(
        pack_documents(create_documents_df(spark, []), WORD_TOKENIZER, 1), []
    )
