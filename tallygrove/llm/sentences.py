"""Split texts into sentences, each a set of normalized words with common obfuscations removed."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallygrove.llm.batches import (
    Words,
    expand_ranges,
    lengths_to_offsets,
    find_run_starts,
)

# Longer sentences are split so that padding with many other words cannot dilute a word's signal.
_MAX_SENTENCE_WORDS = 16
_MAX_WORD_CHARS = 40
_MIN_SPELLED_LETTERS = 4


@dataclass(frozen=True)
class Sentences:
    """Dictionary-encoded sentences of a text batch. Each text has at least one, possibly empty.

    Attributes:
        words: the distinct words in the batch.
        members: indices into `words`, grouped by sentence and deduplicated within each sentence.
        bounds: the start offset of each sentence in `members`, followed by the final end offset.
        first_of_text: the index of each text's first sentence.
    """

    words: pa.Array
    members: np.ndarray
    bounds: np.ndarray
    first_of_text: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Sentences":
        """Split texts into sentences at newlines and after words ending in `.`, `!` or `?`.

        Words are lowercased and stripped of non-alphanumerics, so `I.d-i*ot` becomes `idiot`. A run
        of single letters, like `i d i o t`, also adds the word that it spells.
        """
        delimited = pc.binary_join_element_wise(
            pc.replace_substring(texts, "\n", ". "), ".", ""
        )
        tokens = Words.split(delimited)
        if pc.max(pc.binary_length(tokens.distinct)).as_py() > _MAX_WORD_CHARS:
            long_word_pattern = rf"\S{{{_MAX_WORD_CHARS}}}"
            tokens = Words.split(
                pc.replace_substring_regex(delimited, long_word_pattern, r"\0 ")
            )
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(tokens.distinct), r"[^\pL\pM\pN]+", ""
        )

        is_end = pc.is_in(
            pc.utf8_slice_codeunits(tokens.distinct, -1), pa.array(list(".!?"))
        )
        is_start = np.roll(is_end.to_numpy(zero_copy_only=False)[tokens.codes], 1)
        positions = np.arange(len(is_start))
        is_start |= (
            positions - np.maximum.accumulate(positions * is_start)
        ) % _MAX_SENTENCE_WORDS == 0
        sentence_ids = np.cumsum(is_start) - 1

        spelled_words, spelled_starts = _find_spelled_out_words(tokens, normalized)
        encoded = pc.dictionary_encode(pa.concat_arrays([normalized, spelled_words]))
        codes = np.concatenate(
            [tokens.codes, len(normalized) + np.arange(len(spelled_words))]
        )
        all_sentence_ids = np.concatenate([sentence_ids, sentence_ids[spelled_starts]])
        pairs = np.sort(all_sentence_ids << 32 | encoded.indices.to_numpy()[codes])
        pairs = pairs[find_run_starts(pairs)]
        offsets = np.append(find_run_starts(pairs >> 32), len(pairs))
        first_sentence_ids = sentence_ids[find_run_starts(tokens.text_of_word)]
        return cls(encoded.dictionary, pairs & 2**32 - 1, offsets, first_sentence_ids)

    def best_of_each_text(
        self, word_scores: np.ndarray, n: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's top `n` sentence scores (sums of word scores) and the index of its first
        top-scoring sentence. Texts with fewer than `n` sentences are padded with their lowest score.
        """
        scores = np.add.reduceat(word_scores[self.members], self.bounds[:-1])
        sizes = np.diff(self.first_of_text, append=len(scores))
        ranked = np.lexsort((-scores, np.repeat(self.first_of_text, sizes)))
        top_ids = ranked[
            self.first_of_text[:, None] + np.minimum(np.arange(n), sizes[:, None] - 1)
        ]
        return scores[top_ids], top_ids[:, 0]

    def words_of(self, sentence_ids: np.ndarray) -> pa.ListArray:
        """Return the words of each given sentence."""
        sizes = np.diff(self.bounds)[sentence_ids]
        word_ids = self.members[expand_ranges(self.bounds[sentence_ids], sizes)]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), self.words.take(word_ids)
        )

    def having(self, keywords: pa.Array) -> pa.ListArray:
        """For each text, return the words of every sentence that contains any of `keywords`."""
        is_keyword = pc.is_in(self.words, keywords).to_numpy(zero_copy_only=False)
        matched_ids = np.flatnonzero(
            np.logical_or.reduceat(is_keyword[self.members], self.bounds[:-1])
        )
        offsets = np.append(
            np.searchsorted(matched_ids, self.first_of_text), len(matched_ids)
        )
        return pa.ListArray.from_arrays(offsets, self.words_of(matched_ids))

    def words_of_each_text(self) -> pa.ListArray:
        """Return the distinct words of each text."""
        sizes = np.diff(self.bounds[self.first_of_text], append=len(self.members))
        pairs = np.sort(np.repeat(np.arange(len(sizes)), sizes) << 32 | self.members)
        pairs = pairs[find_run_starts(pairs)]
        offsets = np.append(find_run_starts(pairs >> 32), len(pairs))
        return pa.ListArray.from_arrays(offsets, self.words.take(pairs & 2**32 - 1))


def _find_spelled_out_words(
    tokens: Words, normalized: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return the words spelled by runs of single letters, and the start position of each run."""
    is_letter = (pc.utf8_length(normalized).to_numpy() == 1)[tokens.codes]
    starts = find_run_starts(np.where(is_letter, tokens.text_of_word, -1))
    sizes = np.diff(starts, append=len(is_letter))
    is_spelled = (
        is_letter[starts] & (sizes >= _MIN_SPELLED_LETTERS) & (sizes <= _MAX_WORD_CHARS)
    )
    starts = starts[is_spelled]
    sizes = sizes[is_spelled]
    letters = normalized.take(tokens.codes[expand_ranges(starts, sizes)])
    runs = pa.ListArray.from_arrays(lengths_to_offsets(sizes), letters)
    return pc.binary_join(runs, pa.scalar("", normalized.type)), starts
