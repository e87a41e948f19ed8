"""Tests for string kernel correctness and classification of held-out and obfuscated insults."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallygrove.llm.sentences import Sentences
from tallygrove.llm.string_kernel import Landmarks, SubsequenceKernel, fit_svm
from tallygrove.llm.toxicity import THRESHOLD, ToxicityTrainer
from tallygrove.session import create_small_dataframe
from tests.llm.support import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_rows_equal

# The insults and their obfuscated variants in this file are synthetic test data.
INSULTS = ["nitwit", "blockhead", "numbskull", "dunderhead"]
LABEL_SCHEMA = "doc_id bigint, label int"


def insert_word(text, word, seed=0):
    words = text.split(" ")
    words.insert(random.Random(seed).randrange(len(words)), word)
    return " ".join(words)


def fit(spark, n_words):
    texts = [generate_text(i, n_words) for i in range(300)]
    rows = [
        (i, insert_word(t, INSULTS[i % 4], i) if i < 60 else t)
        for i, t in enumerate(texts)
    ]
    labels = [(i, int(i < 60)) for i in range(300)] + [
        (0, 1),
        (61, None),
        (None, 1),
        (999, 1),
    ]
    return ToxicityTrainer().fit(
        create_documents_df(spark, rows),
        create_small_dataframe(spark, labels, LABEL_SCHEMA),
    )


@pytest.fixture(scope="module", params=[8, 150], ids=["sentences", "documents"])
def model(spark, request):
    return fit(spark, request.param)


def test_kernel_and_nystrom_approximation_match_reference_on_landmarks():
    kernel = SubsequenceKernel()
    words = ["cat", "cart", "banana", "bandana", "a", "été", "aaaaaa"]

    def vectorize(word):
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), kernel.length):
            if (
                gaps := indices[-1] - indices[0] + 1 - kernel.length
            ) <= kernel.max_gaps:
                weights[tuple(padded[i] for i in indices)] += kernel.decay**gaps
        return {
            key: w / np.linalg.norm(list(weights.values()))
            for key, w in weights.items()
        }

    def compute_similarity(a, b):
        return (
            sum(w * vectorize(b).get(key, 0) for key, w in vectorize(a).items())
            ** kernel.degree
        )

    expected = np.array(
        [[compute_similarity(a, b) for b in words] for a in [*words, "carat", ""]]
    )
    landmarks = Landmarks(kernel, words)
    actual = landmarks.similarities([*words, "carat", ""])
    assert actual == pytest.approx(expected, abs=1e-5)
    features = actual @ landmarks.whitening()
    assert features @ features[: len(words)].T == pytest.approx(expected, abs=1e-5)


def test_svm_finds_maximum_margin():
    points = np.array([[1.0, 5], [1, -5], [3, 5], [3, -5], [9, 40]])
    weights, bias = fit_svm(points, points[:, 0] > 2, cost=1e6)
    assert [*weights, bias] == pytest.approx([1, 0, -2], abs=1e-3)


def test_sentences_are_split_into_normalized_word_sets():
    sentences = Sentences.split(pa.array(["Go, go A-way! n i t s\nnow", ""]))
    actual = sentences.words_of(np.arange(len(sentences.bounds) - 1)).to_pylist()
    assert list(map(set, actual)) == [{"go", "away"}, {*"nits", "nits"}, {"now"}, {""}]
    assert sentences.first_of_text.tolist() == [0, 3]


def test_detects_plain_and_obfuscated_insults_without_false_positives(spark, model):
    obfuscated = [
        "N.I.T.W.I.T",
        "n i t w i t",
        "block-head",
        "numbskuull",
        "dunderxhead",
    ]
    toxic_texts = [
        insert_word(generate_text(500 + i, 200), w, i)
        for i, w in enumerate(INSULTS + obfuscated)
    ]
    toxic_texts.append(generate_text(1, 30_000) + " nitwit")
    clean_texts = [generate_text(600 + i, 300) for i in range(50)]
    scores = dict(
        model.score_documents(
            create_documents_df(spark, enumerate(toxic_texts + clean_texts))
        ).collect()
    )
    assert sorted(i for i, score in scores.items() if score >= THRESHOLD) == list(
        range(len(toxic_texts))
    )


def predict_toxicity(spark, model, texts):
    scores = sorted(
        model.score_documents(create_documents_df(spark, enumerate(texts))).collect()
    )
    return [row.score >= THRESHOLD for row in scores]


def fit_toxicity_model(spark, toxic_texts, clean_texts):
    labels_df = create_small_dataframe(
        spark, enumerate([1] * len(toxic_texts) + [0] * len(clean_texts)), LABEL_SCHEMA
    )
    return ToxicityTrainer().fit(
        create_documents_df(spark, enumerate(toxic_texts + clean_texts)), labels_df
    )


def generate_text_with_remarks(seed, words):
    return generate_text(seed, 150) + "".join(f"\nSo {word}." for word in words)


def test_model_learns_stem_from_single_occurrence_variants(spark):
    suffix_groups = ["s ted ter", "tish ism like", "hood ery ling", "ess ful ward"]
    variants = [
        [f"nitwit{suffix}" for suffix in group.split()] for group in suffix_groups
    ]
    toxic_texts = [
        generate_text_with_remarks(i, words) for i, words in enumerate(variants)
    ]
    model = fit_toxicity_model(
        spark, toxic_texts, [generate_text(100 + i, 150) for i in range(60)]
    )
    assert {variant for group in variants for variant in group} <= set(model.landmarks)
    unseen_texts = [
        generate_text_with_remarks(900, ["nitwitty"]),
        generate_text_with_remarks(901, ["kind"]),
    ]
    assert predict_toxicity(spark, model, unseen_texts) == [True, False]


def test_model_pools_one_sentence_for_unambiguous_insults(model):
    assert model.n_pooled == 1


def test_model_pools_multiple_sentences_for_ambiguous_words(spark):
    toxic_texts = [generate_text_with_remarks(i, ["turkey"] * 3) for i in range(80)]
    toxic_texts = [insert_word(text, "turkey", i) for i, text in enumerate(toxic_texts)]
    clean_texts = [
        generate_text_with_remarks(100 + i, ["turkey"] * (i < 8)) for i in range(240)
    ]
    model = fit_toxicity_model(spark, toxic_texts, clean_texts)
    one_mention, three_mentions = (
        generate_text_with_remarks(900, ["turkey"] * n) for n in (1, 3)
    )
    assert model.n_pooled > 1
    assert predict_toxicity(
        spark, model, [one_mention, three_mentions, "So turkey.", None]
    ) == [False, True, True, False]


def test_edge_case_rows_are_scored_and_retained_unchanged(spark, model):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS)
    assert all(
        0 <= row.score < THRESHOLD for row in model.score_documents(docs_df).collect()
    )
    assert_rows_equal(
        model.drop_toxic(create_documents_df(spark, [*EDGE_CASE_ROWS, (6, "Nitwit!")])),
        docs_df.collect(),
    )
    assert_rows_equal(model.drop_toxic(create_documents_df(spark, [])), [])


@pytest.mark.parametrize("labels", [[], [(4, 0)], [(4, 1)], [(1, 1), (4, 0)]])
def test_model_drops_no_rows_when_training_data_is_insufficient(spark, labels):
    docs_df = create_documents_df(spark, EDGE_CASE_ROWS[:5])
    model = ToxicityTrainer().fit(
        docs_df, create_small_dataframe(spark, labels, LABEL_SCHEMA)
    )
    assert model.drop_toxic(docs_df).count() == 5
