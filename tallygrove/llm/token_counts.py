"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton finds all vocabulary pieces in a word. A Viterbi pass then tracks only
the best score and its token count at each position, so no lattice or backtracking is needed.

The rules match the `tokenizers` `Unigram` model with the `Metaspace` pre-tokenizer:

- Every space starts a word and is encoded as `▁`. A leading space is added if missing.
- Scores are summed left to right in double precision.
- Ties go to the path whose last piece starts earlier.
- A character with no single-character piece may be treated as unknown, at the minimum score minus
  ten. With byte fallback, each of its UTF-8 bytes counts as a token. Otherwise, consecutive
  unknown characters count as one token.
"""

import json
import math
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor

from tallygrove.llm.batches import WordCache, Words, map_texts
from tallygrove.llm.columns import null_to_empty

SPACE_MARKER = "▁"

_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """Vocabulary pieces that can match text, with their log probabilities."""

    scores: Mapping[str, float]
    byte_fallback: bool = False

    @classmethod
    def load(cls, path: str) -> "UnigramVocabulary":
        """Load a `tokenizers` JSON file containing a unigram model, or a SentencePiece model.

        A SentencePiece BPE model stores integer ranks instead of log probabilities, so its
        probabilities are derived from the ranks using Zipf's law.
        """
        if path.endswith(".json"):
            model = json.loads(Path(path).read_text("utf-8"))["model"]
            if model["type"] != "Unigram":
                raise ValueError(
                    f"{path} holds a {model['type']} model, not a unigram one"
                )
            return cls(dict(model["vocab"]), model.get("byte_fallback", False))

        model = SentencePieceProcessor(model_file=path)
        piece_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            i for i in piece_ids if not any(check(i) for check in special_checks)
        ]
        scores = {model.id_to_piece(i): model.get_score(i) for i in regular_ids}
        if all(score.is_integer() for score in scores.values()):
            normalizer = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = {
                piece: -math.log(rank * normalizer)
                for rank, piece in enumerate(scores, 1)
            }
        return cls(scores, any(map(model.is_byte, piece_ids)))


class ViterbiTokenCounter:
    """Token counter that runs a count-only Viterbi search over a vocabulary."""

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._memo = WordCache()

    def count_word(self, word: str) -> int:
        """Return the number of tokens in the highest-scoring segmentation of `word`."""
        # Matches are ordered by end position, longest first, so a strict comparison preserves
        # the tie-breaking rule.
        matches = self._automaton.iter(word)
        if not self._characters.issuperset(word):
            unknown = [
                (i, (1, None)) for i, c in enumerate(word) if c not in self._characters
            ]
            matches = sorted([*matches, *unknown], key=lambda match: match[0])

        best_scores = [0.0] + [-math.inf] * len(word)
        token_counts = [0] * len(best_scores)
        ends_with_unknown = [False] * len(best_scores)
        for last_idx, (length, score) in matches:
            end = last_idx + 1
            start = end - length
            candidate_score = best_scores[start] + (
                self._unknown_score if score is None else score
            )
            if candidate_score > best_scores[end]:
                if score is not None:
                    n_added = 1
                elif self._byte_fallback:
                    n_added = len(word[last_idx].encode())
                else:
                    n_added = 0 if ends_with_unknown[start] else 1
                best_scores[end], token_counts[end] = (
                    candidate_score,
                    token_counts[start] + n_added,
                )
                ends_with_unknown[end] = score is None
        return token_counts[-1]

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        normalized = pc.replace_substring(texts, SPACE_MARKER, " ")
        words = Words.from_lists(pc.split_pattern(normalized, " "))
        totals = words.sum_per_text(
            self._memo.apply(self._count_words, words.distinct).to_numpy()
        )
        # Splitting yields a spurious empty word for a leading space or an empty text.
        has_empty_word = pc.or_(
            pc.starts_with(normalized, " "), pc.equal(normalized, "")
        )
        totals -= has_empty_word.to_numpy(zero_copy_only=False) * self.count_word(
            SPACE_MARKER
        )
        return pa.array(totals.astype(np.int64))

    def _count_words(self, words: list[str]) -> pa.Array:
        return pa.array([self.count_word(SPACE_MARKER + word) for word in words])


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return `(doc_id, n_bytes, n_tokens)` for every row, without a shuffle.

    Null and empty texts have zero tokens. Runtime is linear in text length, even for one long word.
    """
    if not vocabulary.scores:
        raise ValueError("the vocabulary has no pieces")
    vocab_bc = docs.sparkSession.sparkContext.broadcast(
        (dict(vocabulary.scores), vocabulary.byte_fallback)
    )
    n_tokens = map_texts(
        "text", lambda: ViterbiTokenCounter(*vocab_bc.value).count_texts, "bigint"
    )
    n_bytes = octet_length(null_to_empty()).cast("bigint")
    return docs.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens"))
