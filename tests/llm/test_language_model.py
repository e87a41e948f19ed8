"""Tests for the Bloom filter language model and unigram baseline against dictionary counts."""

from collections import Counter
from math import log10

import numpy as np
import pytest

from tallygrove.llm.bloom import LogFrequencyBloom, mix_hash64
from tallygrove.llm.language_model import BloomLanguageModel, Smoothing
from tallygrove.llm.unigrams import UnigramModel
from tests.llm.support import ROWS, create_documents_df, generate_text, words_of
from tests.support import assert_rows_equal

TRAINING_ROWS = ROWS[::2] + ROWS[-3:]
END = None


def collect_with_doc_id(scores_df):
    return scores_df.select("document.doc_id", *scores_df.columns[1:]).collect()


def test_bloom_levels_are_never_underestimated_and_rarely_overestimated():
    bloom = LogFrequencyBloom()
    keys = mix_hash64(np.arange(1, 100_001, dtype=np.uint64))
    counts = np.concatenate(
        [10**6 // np.arange(1, 50_001) ** 2 + 1, np.zeros(50_000, int)]
    )
    bitset = bloom.build(keys[:50_000], counts[:50_000])
    errors = bloom.probe(bitset, np.array([0, len(bitset)]), keys) - bloom.levels_of(
        counts
    )
    assert errors.min() == 0
    assert (errors > 0).mean() < 0.02
    assert bloom.levels_of(np.array([0, 1, 2, 3, 4, 2**40])).tolist() == [
        0,
        1,
        2,
        2,
        3,
        41,
    ]


@pytest.mark.parametrize("max_broadcast_tokens", [1, 200, 10**6])
def test_unigram_scores_are_exact_for_any_broadcast_limit(spark, max_broadcast_tokens):
    counts = Counter(
        token for _, text in TRAINING_ROWS for token in [*words_of(text), END]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in ROWS:
        token_counts = [counts[token] for token in [*words_of(text), END]]
        score = sum(log10((count + 0.1) / smoothed_total) for count in token_counts)
        expected.append(
            (doc_id, len(token_counts), sum(map(bool, token_counts)), score)
        )
    model = UnigramModel.fit(create_documents_df(spark, TRAINING_ROWS))
    assert_rows_equal(
        collect_with_doc_id(
            model.score(create_documents_df(spark, ROWS), max_broadcast_tokens)
        ),
        expected,
    )


def test_large_bloom_filter_scores_match_quantised_reference(spark):
    def iter_ngrams(text):
        tokens = (END, *words_of(text), END)
        for i in range(1, len(tokens)):
            yield [tokens[i - n : i + 1] for n in range(min(i + 1, 3))]

    def get_quantised_count(ngram):
        lower_bound = 2 ** counts[ngram].bit_length() // 2
        return (lower_bound * (2 * lower_bound - 1)) ** 0.5

    def compute_probability(ngrams):
        if len(ngrams) == 1:
            return (get_quantised_count(ngrams[0]) + 0.1) / (
                sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
            )
        context_count = get_quantised_count(ngrams[-1][:-1])
        prior = 20 + context_count / 2
        return (
            get_quantised_count(ngrams[-1]) + prior * compute_probability(ngrams[:-1])
        ) / (context_count + prior)

    counts = Counter(
        ngram
        for _, text in TRAINING_ROWS
        for ngrams in iter_ngrams(text)
        for ngram in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    smoothing = Smoothing(order=3, bloom=LogFrequencyBloom(bits_per_event=4096))
    model = BloomLanguageModel.fit(create_documents_df(spark, TRAINING_ROWS), smoothing)
    expected = [
        (i, sum(log10(compute_probability(g)) for g in iter_ngrams(text)))
        for i, text in ROWS
    ]
    assert_rows_equal(
        collect_with_doc_id(model.score(create_documents_df(spark, ROWS))), expected
    )


def test_sharded_lookup_matches_broadcast_lookup(spark):
    model = BloomLanguageModel.fit(create_documents_df(spark, ROWS[3:8]))
    docs = create_documents_df(spark, ROWS)
    assert_rows_equal(
        collect_with_doc_id(model.score(docs, broadcast_limit=0)),
        collect_with_doc_id(model.score(docs)),
    )


def test_fluent_held_out_text_scores_higher_than_reversed_text(spark):
    phrases = [generate_text(seed, 6) for seed in range(30)]
    rows = [(i, " ".join(phrases[i % 7 :: i % 5 + 1])) for i in range(35)]
    fluent_text = " ".join(phrases[::-3])
    held_out_df = create_documents_df(
        spark, [(0, fluent_text), (1, " ".join(fluent_text.split()[::-1]))]
    )
    scores = dict(
        collect_with_doc_id(
            BloomLanguageModel.fit(create_documents_df(spark, rows)).score(held_out_df)
        )
    )
    assert 0 > scores[0] > scores[1] / 2


@pytest.mark.parametrize("kind", [UnigramModel, BloomLanguageModel])
def test_empty_tables(spark, kind):
    model = kind.fit(create_documents_df(spark, []))
    assert_rows_equal(model.score(create_documents_df(spark, [])), [])
    assert_rows_equal(
        model.score(create_documents_df(spark, [(1, "new words")])).select("score"),
        [(0.0,)],
    )
