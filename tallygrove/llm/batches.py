"""Utilities for processing Arrow text batches within Spark tasks using bounded memory."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tallygrove.llm.columns import null_to_empty

BLOCK_BYTES = 2 * 2**20

# Added to each row's text size, so the byte limit also bounds the number of rows per block.
_ROW_OVERHEAD_BYTES = 512
_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

BlockFunction = Callable[[pa.Array], pa.Array]
Summarizer = Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]]


def _prepare_text_for_udf(spark: SparkSession, text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD for use in a Python UDF.

    Also limits Arrow batches to about one block, unless the session already configures a size.
    Default batches are many times larger, and the JVM and Python each hold several copies of one.
    """
    if spark.conf.get(_BATCH_SIZE_CONF, None) is None:
        spark.conf.set(_BATCH_SIZE_CONF, BLOCK_BYTES * 3 // 4)
    return make_valid_utf8(null_to_empty(text))


def iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices of about `BLOCK_BYTES` each. An individual text is never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    block_ids = (np.cumsum(sizes) - sizes) // BLOCK_BYTES
    starts = find_run_starts(block_ids).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(texts)]))


def map_texts(
    text: Column | str, init_task: Callable[[], BlockFunction], return_type: str
) -> Column:
    """Compute a `return_type` column from blocks of texts, treating nulls as empty strings.

    `init_task` runs once per task and returns the function to apply to each block.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_block = init_task()
        for texts in batches:
            yield from (process_block(texts[rows]) for rows in iter_block_slices(texts))

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for a filter on it.
    return arrow_udf(run, return_type).asNondeterministic()(
        _prepare_text_for_udf(SparkSession.active(), text)
    )


def summarize_texts(docs: DataFrame, summarize: Summarizer, schema: str) -> DataFrame:
    """Apply `summarize` to each partition's text blocks and return the resulting rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return summarize(
            batch[0][rows] for batch in batches for rows in iter_block_slices(batch[0])
        )

    texts = docs.select(_prepare_text_for_udf(docs.sparkSession, "text").alias("text"))
    return texts.mapInArrow(run, schema)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text block, in order. `codes` index into `distinct`."""

    distinct: pa.Array
    codes: np.ndarray
    text_of_word: np.ndarray
    n_texts: int

    @classmethod
    def from_lists(cls, word_lists: pa.ListArray) -> "Words":
        encoded = pc.dictionary_encode(word_lists.flatten())
        parent_indices = pc.list_parent_indices(word_lists).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            parent_indices,
            len(word_lists),
        )

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, dropping empty tokens."""
        words = cls.from_lists(pc.ascii_split_whitespace(texts))
        is_word = (pc.binary_length(words.distinct).to_numpy() > 0)[words.codes]
        return cls(
            words.distinct,
            words.codes[is_word],
            words.text_of_word[is_word],
            len(texts),
        )

    def count_per_text(self) -> np.ndarray:
        return np.bincount(self.text_of_word, minlength=self.n_texts)

    def sum_per_text(self, word_weights: np.ndarray) -> np.ndarray:
        """Sum the weights of each text's words, given one weight per distinct word."""
        return np.bincount(self.text_of_word, word_weights[self.codes], self.n_texts)


class WordCache:
    """Caches an expensive function's results for the first `capacity` distinct words of a task.

    Frequent words appear early, so no eviction is needed.
    """

    _WORDS_PER_CALL = 1024

    def __init__(self, capacity: int = 400_000):
        self._capacity = capacity
        self._words: list[pa.Array] = []
        self._values: list[pa.Array] = []

    def apply(
        self, compute: Callable[[list[str]], pa.Array], words: pa.Array
    ) -> pa.Array:
        """Return the values for distinct `words`, calling `compute` only on cache misses."""
        cached_words = pa.chunked_array(self._words, words.type)
        indices = pc.index_in(words, cached_words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(cached_words) + np.arange(len(new_words))
        strings = new_words.to_numpy(zero_copy_only=False)
        computed = [
            compute(list(chunk)) for chunk in batched(strings, self._WORDS_PER_CALL)
        ]
        values = pa.concat_arrays(self._values + computed)
        if len(cached_words) < self._capacity:
            self._words, self._values = [*self._words, new_words], [values]
        return values.take(indices)
