"""Sentence-level toxicity classification with a string-kernel support vector machine.

Sentence similarity is the subsequence kernel summed over all word pairs, so an insult obfuscated
with gaps or inserted characters still resembles its original form. The SVM uses Nyström
features from a few hundred landmark words. The margin therefore decomposes into per-word scores,
which each task computes once per distinct word.

Labels may apply to sentences or longer texts. Every sentence of a clean text is treated as clean.
A toxic text is represented by its highest-scoring sentence, reselected after each fit (MI-SVM,
Andrews et al., 2002), and by any sentences containing a high-confidence cue word.

A text takes the score of its most toxic sentence, unless the labels show that a single borderline
sentence is usually harmless. In that case, the top few sentence margins are averaged.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import batched, chain
from math import log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    left,
    length,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallygrove.llm.batches import WordCache, map_texts, lengths_to_offsets
from tallygrove.llm.documents import sample_labelled_docs
from tallygrove.llm.sentences import Sentences
from tallygrove.llm.string_kernel import Landmarks, SubsequenceKernel, fit_svm
from tallygrove.session import store

THRESHOLD = 0.3

# Scores are a logistic function of the margin, with the SVM decision boundary at `THRESHOLD`.
_SLOPE = 4.0
# Expected fraction of toxic texts among those that contain a truly toxic word.
_CUE_PRECISION = 0.95
# Minimum log-likelihood ratios for a cue word and a high-confidence cue word, respectively.
_FAIR_EVIDENCE, _SURE_EVIDENCE = 6.0, 8.0
# Each additional pooled sentence must eliminate more than this many misclassifications.
_ERRORS_PER_POOLED_SENTENCE = 2

Sentence = tuple[str, ...]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    A sentence's margin is `bias` plus its kernel similarities to the landmarks, weighted by
    `coefficients`. A text's margin is the mean of its top `n_pooled` sentence margins.
    """

    kernel: SubsequenceKernel
    landmarks: tuple[str, ...] = ()
    coefficients: tuple[float, ...] = ()
    bias: float = -1.0
    n_pooled: int = 1

    def worst_sentence(self, text: Column | str) -> Column:
        """Return a struct with the `margin` and `words` of the text's highest-scoring sentence.

        The `means` field holds the mean of the top k margins for k from 1 to `n_pooled`.
        """
        kernel = self.kernel
        words = self.landmarks
        bias = self.bias
        n_pooled = self.n_pooled
        coefficients = np.array(self.coefficients, np.float32)

        def create_scorer():
            landmarks = Landmarks(kernel, words)
            cache = WordCache()

            def score_words(new_words: list[str]) -> pa.Array:
                return pa.array(
                    np.einsum("wl,l", landmarks.similarities(new_words), coefficients)
                )

            def score_batch(texts: pa.Array) -> pa.StructArray:
                sentences = Sentences.split(texts)
                scores = (
                    cache.apply(score_words, sentences.words)
                    .to_numpy()
                    .astype(np.float64)
                )
                top_scores, sentence_indices = sentences.best_of_each_text(
                    scores, n_pooled
                )
                means = bias + top_scores.cumsum(axis=1) / np.arange(1, n_pooled + 1)
                columns = [
                    means[:, 0],
                    sentences.words_of(sentence_indices),
                    means.tolist(),
                ]
                return pa.StructArray.from_arrays(columns, ["margin", "words", "means"])

            return score_batch

        schema = "margin double, words array<string>, means array<double>"
        return map_texts(text, create_scorer, schema)

    def score(self, text: Column | str) -> Column:
        """Return a score from 0 to 1. Null or wordless texts score like a sentence with no cues."""
        margin = self.worst_sentence(text)["means"][self.n_pooled - 1]
        clean_odds = exp(-_SLOPE * margin) * (1 - THRESHOLD) / THRESHOLD
        return 1 / (1 + clean_odds)

    def score_documents(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, score)` for every row, without a shuffle.

        Identical texts get the same score, and IDs may be null or duplicated. `n_pooled` toxic
        sentences anywhere in a text are enough to flag it, regardless of its length.
        """
        return docs.select("doc_id", self.score("text").alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, preserving all columns."""
        return docs.filter(self.score("text") < threshold)


@dataclass(frozen=True)
class ToxicityTrainer:
    """Hyperparameters and training procedure for a `ToxicityModel`.

    Attributes:
        max_labelled: maximum number of labelled training rows, sampled by hash.
        n_landmarks: landmark budget, split evenly between toxic cue words and similar clean words.
        rounds: number of iterations of sentence selection and SVM fitting.
        sentences_per_round: maximum number of sentences sampled per class in each round.
            For the clean class, the highest-scoring sentences are selected.
        cost: SVM penalty for margin violations.
        stem_lengths: prefix lengths used for stemming. Words that share such a prefix are treated
            as forms of the same word.
        max_pooled: maximum number of sentence margins averaged per text. With 1, a single toxic
            sentence always flags the text.
    """

    kernel: SubsequenceKernel = SubsequenceKernel()
    max_labelled: int = 20_000
    n_landmarks: int = 320
    rounds: int = 3
    sentences_per_round: int = 4_000
    cost: float = 3.0
    stem_lengths: tuple[int, ...] = (5, 6, 7)
    max_pooled: int = 3

    def fit(self, docs: DataFrame, labels: DataFrame) -> ToxicityModel:
        """Fit a model on the texts labelled 1 or 0 in `labels`, which has `(doc_id, label)` rows.

        Texts are deduplicated. If either class is missing, the model flags no text as toxic.
        """
        sample = sample_labelled_docs(docs, labels, self.max_labelled)
        sample = store(
            sample.groupBy("text").agg(F.max("label").alias("label")), "labelled"
        )
        cues = self._find_cues(sample)
        model = ToxicityModel(
            self.kernel, tuple(cues), tuple(map(log1p, cues.values()))
        )
        if not cues:
            return model

        strong_cues = pa.array(
            [word for word in cues if cues[word] >= _SURE_EVIDENCE], pa.string()
        )
        cue_matches = _map_sentences(
            lambda batch: batch.having(strong_cues), "array<array<string>>"
        )
        cue_sentences = self._draw(
            sample.filter("label = 1").select(explode(cue_matches).alias("words"))
        )
        negatives: set[Sentence] = set()
        for _ in range(self.rounds):
            scored = sample.select("label", model.worst_sentence("text").alias("worst"))
            top_sentences = store(scored.select("label", "worst.*"), "sentences")
            hard_negatives = self._draw(
                top_sentences.filter("label = 0"), F.round("margin", 4).desc()
            )
            negatives |= hard_negatives
            new_landmarks = _find_hard_negatives(
                model, hard_negatives, self.n_landmarks // 2 // self.rounds
            )
            positives = cue_sentences | self._draw(top_sentences.filter("label = 1"))
            model = self._solve(
                model.landmarks + new_landmarks, sorted(positives), sorted(negatives)
            )
        return replace(model, n_pooled=self._choose_pooling(model, sample))

    def _choose_pooling(self, model: ToxicityModel, sample: DataFrame) -> int:
        """Return the pooling size that minimizes misclassifications plus a per-sentence penalty."""
        means = replace(model, n_pooled=self.max_pooled).worst_sentence("text")["means"]
        pooled_margins = sample.select(
            "label", posexplode(means).alias("n_further", "margin")
        )
        n_errors = count_if((col("margin") >= 0) != (col("label") == 1))
        cost = n_errors + col("n_further") * _ERRORS_PER_POOLED_SENTENCE
        costs = pooled_margins.groupBy("n_further").agg(cost.alias("cost"))
        return 1 + costs.orderBy("cost", "n_further").first().n_further

    def _find_cues(self, sample: DataFrame) -> dict[str, float]:
        """Return the words most predictive of toxicity, mapped to their evidence.

        Evidence is the log-likelihood ratio (LLR) of a word being toxic versus neutral. Each toxic
        text votes for its highest-LLR word. For a word with no votes, toxic texts count only once
        per winning word; otherwise every rare word in a heavily duplicated text would qualify.
        Inflected forms of an insult may be too rare individually, so evidence is pooled by stem.
        """
        toxic_rate = sample.agg(avg("label")).first()[0]
        if toxic_rate in (None, 0, 1):
            return {}
        precision = max(_CUE_PRECISION, (1 + toxic_rate) / 2)

        def compute_llr(n_toxic: Column) -> Column:
            clean_penalty = col("n_clean") * log((1 - toxic_rate) / (1 - precision))
            return n_toxic * log(precision / toxic_rate) - clean_penalty

        def explode_words(texts: DataFrame) -> DataFrame:
            words = _map_sentences(Sentences.words_of_each_text, "array<string>").alias(
                "words"
            )
            tokenized = texts.select(
                xxhash64("text").alias("text_hash"), "label", words
            )
            return tokenized.select(
                "text_hash", "label", explode("words").alias("word")
            )

        counts = (
            explode_words(sample)
            .groupBy("word")
            .agg(F.sum("label"), F.sum(1 - col("label")))
        )
        counts = store(counts.toDF("word", "n_toxic", "n_clean"), "word-uses")
        candidates = (
            counts.withColumn("evidence", compute_llr(col("n_toxic")))
            .filter("evidence > 0 AND word != ''")
            .join(
                self._shared_evidence(counts, compute_llr).hint("merge"), "word", "left"
            )
            .withColumn("evidence", greatest("evidence", "shared"))
        )
        top_word = F.max(struct("evidence", "word")).over(
            Window.partitionBy("text_hash")
        )["word"]
        deduplicated_llr = greatest(compute_llr(col("n_winners")), "shared")
        cues = (
            explode_words(sample.filter("label = 1"))
            .join(candidates.hint("merge"), "word")
            .withColumn("winner", top_word)
            .groupBy("word", "evidence", "shared", "n_clean")
            .agg(
                count_if(col("word") == col("winner")).alias("votes"),
                size(collect_set("winner")).alias("n_winners"),
            )
            .filter((col("votes") > 0) | (deduplicated_llr >= _FAIR_EVIDENCE))
        )
        ranked_cues = cues.orderBy(desc("evidence"), "word").select("word", "evidence")
        return dict(ranked_cues.take(self.n_landmarks // 2))

    def _shared_evidence(
        self, counts: DataFrame, llr_fn: Callable[[Column], Column]
    ) -> DataFrame:
        """Return `(word, shared)` with each word's highest stem LLR, for high-confidence stems.

        Each distinct form in toxic texts counts once for its stem, and every clean occurrence
        counts against it.
        """
        word_forms = (
            counts.withColumn(
                "n", explode(lit(list(self.stem_lengths)).cast("array<int>"))
            )
            .filter(length("word") >= col("n"))
            .withColumn("stem", left("word", "n"))
        )
        stems = (
            word_forms.groupBy("stem")
            .agg(count_if(col("n_toxic") > 0), F.sum("n_clean"))
            .toDF("stem", "n_forms", "n_clean")
            .select("stem", llr_fn(col("n_forms")).alias("shared"))
            .filter(col("shared") >= _SURE_EVIDENCE)
        )
        matched_forms = word_forms.filter("n_toxic > 0").join(
            stems.hint("merge"), "stem"
        )
        return matched_forms.groupBy("word").agg(F.max("shared").alias("shared"))

    def _draw(self, sentences: DataFrame, *order_by: Column) -> set[Sentence]:
        """Collect `words` from up to `sentences_per_round` rows, sorted by `order_by` then hash."""
        normalized = sentences.withColumn("words", sort_array("words"))
        rows = normalized.orderBy(*order_by, xxhash64("words")).take(
            self.sentences_per_round
        )
        return {tuple(row.words) for row in rows}

    def _solve(
        self, words: tuple[str, ...], toxic: list[Sentence], clean: list[Sentence]
    ) -> ToxicityModel:
        landmarks = Landmarks(self.kernel, words)
        whitening = landmarks.whitening().astype(np.float32)
        features = np.concatenate(
            [
                _compute_sentence_kernel(landmarks, batch) @ whitening
                for batch in batched(toxic + clean, 256)
            ]
        )
        weights, bias = fit_svm(
            features, np.arange(len(features)) < len(toxic), self.cost
        )
        return ToxicityModel(
            self.kernel, words, tuple((whitening @ weights).tolist()), bias
        )


def _map_sentences(
    extract: Callable[[Sentences], pa.Array], return_type: str
) -> Column:
    return map_texts(
        "text", lambda: lambda texts: extract(Sentences.split(texts)), return_type
    )


def _compute_sentence_kernel(
    landmarks: Landmarks, sentences: Sequence[Sentence]
) -> np.ndarray:
    offsets = lengths_to_offsets(list(map(len, sentences)))[:-1]
    return np.add.reduceat(landmarks.similarities(list(chain(*sentences))), offsets)


def _find_hard_negatives(
    model: ToxicityModel, clean: set[Sentence], limit: int
) -> tuple[str, ...]:
    """Return the top non-landmark words in clean sentences by frequency-weighted toxicity score."""
    counts = Counter(chain(*clean))
    landmarks = Landmarks(model.kernel, model.landmarks)
    scores = {}
    for words in batched(sorted(counts.keys() - {"", *model.landmarks}), 2048):
        values = landmarks.similarities(words) @ model.coefficients
        scores |= {
            w: value * log(2 + counts[w])
            for w, value in zip(words, values, strict=True)
        }
    return tuple(sorted(scores, key=scores.get, reverse=True)[:limit])
