"""Tests for bottom-k sketch estimates against exact shingle sets."""

import pytest
from pyspark.sql.functions import aggregate, array, collect_list

from tallygrove.llm.fingerprints import BottomKSketcher, sketch_from_hex, sketch_to_hex
from tallygrove.session import create_small_dataframe
from tests.llm.support import (
    ROWS,
    assert_no_python_udfs,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import assert_rows_equal

SKETCHER = BottomKSketcher(k=256)


def shingles(text):
    words = words_of(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compute_similarities(spark, pairs):
    pairs_df = create_small_dataframe(spark, pairs, "a string, b string")
    sketches_df = pairs_df.select(
        *[SKETCHER.sketch(column).alias(column) for column in "ab"]
    )
    return sketches_df.select(
        SKETCHER.resemblance("a", "b"), SKETCHER.containment("a", "b")
    ).collect()


def test_shingle_counts_are_exact_for_short_texts_and_approximate_for_long_texts(spark):
    texts = [text for _, text in ROWS]
    sketches_df = SKETCHER.sketch_documents(
        create_documents_df(spark, enumerate(texts))
    )
    for row in sketches_df.withColumn(
        "read", sketch_from_hex(sketch_to_hex("sketch"))
    ).collect():
        n = len(shingles(texts[row.doc_id]))
        assert row.n_shingles == (n if n < 256 else pytest.approx(n, rel=0.2))
        assert row.read == row.sketch == sorted(set(row.sketch))
    assert_no_python_udfs(sketches_df)


@pytest.mark.parametrize(("n_words", "tolerance"), [(100, 1e-12), (4000, 0.1)])
def test_resemblance_and_containment(spark, n_words, tolerance):
    text1 = generate_text(1, n_words)
    text2 = generate_text(2, n_words)
    pairs = [
        (text1, text1),
        (text1, text2),
        (text1, f"{text1} {text2}"),
        (f"{text2}\n{text1}", text1),
    ]
    for actual, texts in zip(compute_similarities(spark, pairs), pairs, strict=True):
        a, b = map(shingles, texts)
        expected = len(a & b) / len(a | b), len(a & b) / len(a)
        assert tuple(actual) == pytest.approx(expected, abs=tolerance)


def test_similarity_of_null_empty_and_short_texts(spark):
    pairs = [
        (None, " "),
        ("", "a"),
        ("a", None),
        ("A  b", "a b"),
        ("a", generate_text(1, 60_000)),
    ]
    assert compute_similarities(spark, pairs) == [
        (1, 1),
        (0, 1),
        (0, 0),
        (1, 1),
        (0, None),
    ]


def test_merged_chunk_sketches_match_full_document_sketch(spark, many_partitions):
    sketcher = BottomKSketcher(k=16)
    words = generate_text(3, 1000).split()
    # Chunks overlap by four words, so that no shingle is lost at a chunk boundary.
    chunks = [(None, " ".join(words[i : i + 104])) for i in range(0, 1000, 100)]
    full_docs = [(None, " ".join(words)), (1, None), (2, "twice")]
    sketches_df = sketcher.sketch_documents(
        create_documents_df(spark, [*chunks, *full_docs[1:], *full_docs[1:]])
    )
    expected = sketcher.sketch_documents(
        create_documents_df(spark, full_docs)
    ).collect()
    assert_rows_equal(sketcher.merge_groups(sketches_df, ["doc_id"]), expected)
    merged_sketch = aggregate(
        collect_list("sketch"), array().cast("array<bigint>"), sketcher.merge
    )
    assert_rows_equal(
        sketches_df.groupBy("doc_id").agg(merged_sketch), [row[:2] for row in expected]
    )
    assert_rows_equal(sketcher.merge_groups(sketches_df.limit(0), ["doc_id"]), [])
