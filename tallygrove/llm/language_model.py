"""An n-gram language model that stores its counts in a log-frequency Bloom filter.

All n-grams in the training texts are counted without pruning, so the filter grows with the
corpus. It is built in shards. If its measured size is within the broadcast limit, scoring needs
no shuffle. Otherwise lookups are shuffled to the shards, which produces identical scores.

Each order is smoothed towards the next lower one by a Dirichlet prior, down to add-k unigrams.
A false positive gives an unseen n-gram a count, so probabilities can sum to somewhat more than 1.
Tokenization follows `tallygrove.llm.unigrams`.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from tallygrove.llm.batches import (
    BLOCK_BYTES,
    map_texts,
    lengths_to_offsets,
    find_run_starts,
    summarize_texts,
)
from tallygrove.llm.bloom import LogFrequencyBloom, mix_hash64, scale
from tallygrove.llm.columns import null_to_empty
from tallygrove.llm.documents import document_key, select_keyed_texts
from tallygrove.llm.unigrams import SMOOTHING_PSEUDOCOUNT, split_tokens
from tallygrove.session import store

BROADCAST_LIMIT_BYTES = 128 * 2**20

_MIN_SHARDS = 16
_TEXT_BYTES_PER_SHARD = 16 * 2**20
_MAX_TASKS = 200_000
_CHUNK_BYTES = 8 * 2**20
# A task merges and flushes its buffered counts once it holds this many keys.
_MAX_BUFFERED_KEYS = 1_500_000
_SHARD_SCHEMA = (
    "shard int, n_words bigint, n_tokens bigint, n_distinct bigint, bits binary"
)

# Distinct keys in ascending order, with their counts.
KeyCounts = tuple[np.ndarray, np.ndarray]
KeyLookup = Callable[[np.ndarray], np.ndarray]


class NGrams:
    """Hashed n-grams for a block of texts, indexed by order and final token position.

    Unigram keys are even and all others are odd. Each text's first word is preceded by an end
    token, and no n-gram extends back past that token.
    """

    def __init__(self, texts: pa.Array, order: int):
        self.tokens = split_tokens(texts)
        words = self.tokens.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        unigrams = (
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64)[self.tokens.codes]
            << 1
        )
        text_starts = lengths_to_offsets(self.tokens.count_per_text())[
            self.tokens.text_of_word
        ]
        position = np.arange(len(unigrams)) - text_starts

        keys = [unigrams]
        for _ in range(1, order):
            keys.append(mix_hash64(mix_hash64(np.roll(keys[-1], 1)) + unigrams) | 1)
        self.exists = position >= np.arange(order)[:, None] - 1
        self._occurrences = np.array(keys)[self.exists]

    def tally(self) -> KeyCounts:
        """Return the distinct keys in ascending order, with their counts."""
        return np.unique(self._occurrences, return_counts=True)

    def spread(self, lookup: KeyLookup) -> np.ndarray:
        """Return each n-gram's `lookup` value by order and token, or 0 where no n-gram exists."""
        keys, inverse = np.unique(self._occurrences, return_inverse=True)
        values = np.zeros(self.exists.shape)
        values[self.exists] = lookup(keys)[inverse]
        return values


@dataclass(frozen=True)
class Smoothing:
    """Hyperparameters of the language model.

    Attributes:
        prior_count, prior_share: for a context seen c times, the next lower order is weighted as
            `prior_count + prior_share * c` observations.
    """

    order: int = 2
    prior_count: float = 20.0
    prior_share: float = 0.5
    bloom: LogFrequencyBloom = LogFrequencyBloom()

    def log_probabilities(
        self, unigram_mass: float, probe: KeyLookup, texts: pa.Array
    ) -> pa.Array:
        """Return each text's log10 probability, using `probe` to look up quantized counts."""
        ngrams = NGrams(texts, self.order)
        counts = ngrams.spread(lambda keys: self.bloom.counts_of(probe(keys)))
        probability = np.minimum((counts[0] + SMOOTHING_PSEUDOCOUNT) / unigram_mass, 1)
        for n in range(1, self.order):
            context_counts = np.roll(counts[n - 1], 1) * ngrams.exists[n]
            # Capping each count at its prefix and suffix counts removes many false positives.
            counts[n] = np.minimum(counts[n], np.minimum(context_counts, counts[n - 1]))
            prior = self.prior_count + self.prior_share * context_counts
            probability = (counts[n] + prior * probability) / (context_counts + prior)
        return pa.array(
            np.bincount(ngrams.tokens.text_of_word, np.log10(probability), len(texts))
        )


@dataclass(frozen=True)
class BloomLanguageModel:
    """A fitted model, holding the Bloom filter `shards`, their total size, and token counts."""

    smoothing: Smoothing
    shards: DataFrame
    n_shards: int
    n_bytes: int
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(
        cls, docs: DataFrame, smoothing: Smoothing = Smoothing()
    ) -> "BloomLanguageModel":
        """Fit on all rows of `docs`. If it is empty, every token maps to the unknown token."""
        n_shards = ceil(
            _estimate_text_bytes(docs) * smoothing.order / _TEXT_BYTES_PER_SHARD
        )
        n_shards = max(n_shards, _MIN_SHARDS)

        def build(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield _build_shard(smoothing.bloom, key[0].as_py(), batches)

        count_ngrams = partial(_count_ngrams, smoothing.order, n_shards)
        partial_counts = summarize_texts(
            docs, count_ngrams, "shard int, keys binary, counts binary"
        )
        by_shard = partial_counts.repartitionById(min(n_shards, _MAX_TASKS), "shard")
        shards = store(
            by_shard.groupBy("shard").applyInArrow(build, _SHARD_SCHEMA), "ngram-filter"
        )
        totals = [
            zeroifnull(F.sum(name)) for name in ("n_words", "n_tokens", "n_distinct")
        ]
        n_words, n_tokens, n_distinct = shards.agg(*totals).first()
        return cls(smoothing, shards, n_shards, 8 * n_words, n_tokens, n_distinct)

    def score(
        self, docs: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
    ) -> DataFrame:
        """Return `(document, score)` per row, where `score` is the full text's log10 probability.

        `document.doc_id` is the row's id. A null or empty text is scored as a single end token,
        and duplicate rows each get the same score.
        """
        unigram_mass = self.n_tokens + SMOOTHING_PSEUDOCOUNT * (self.n_distinct + 1)
        score_block = partial(self.smoothing.log_probabilities, unigram_mass)
        if self.n_bytes > broadcast_limit:
            return self._score_at_shards(docs, score_block)
        score_with_broadcast = partial(score_block, self._broadcast())
        score = map_texts("text", lambda: score_with_broadcast, "double")
        return docs.select(document_key(), score.alias("score"))

    def _broadcast(self) -> KeyLookup:
        """Broadcast the filter and return a lookup function for keys in ascending order.

        Consecutive shards are broadcast in chunks, so the driver process never holds the whole
        filter. An empty shard is represented by a single zeroed 64-bit word.
        """
        sizes = np.ones(self.n_shards, np.int64)
        bloom = self.smoothing.bloom
        for shard, n_words in self.shards.select("shard", "n_words").collect():
            sizes[shard] = n_words
        shard_offsets = lengths_to_offsets(sizes)
        chunk_starts = find_run_starts(8 * shard_offsets[:-1] // _CHUNK_BYTES).tolist()

        def broadcast_chunk(start: int, end: int) -> Broadcast:
            offsets = shard_offsets - shard_offsets[start]
            words = np.zeros(offsets[end], np.uint64)
            for row in self.shards.filter(
                col("shard").between(start, end - 1)
            ).collect():
                words[offsets[row.shard] : offsets[row.shard + 1]] = np.frombuffer(
                    row.bits, np.uint64
                )
            return self.shards.sparkSession.sparkContext.broadcast((words, offsets))

        chunks = list(
            map(broadcast_chunk, chunk_starts, [*chunk_starts[1:], self.n_shards])
        )

        def probe(keys: np.ndarray) -> np.ndarray:
            parts = np.split(
                keys, np.searchsorted(scale(keys, len(sizes)), chunk_starts[1:])
            )
            pairs = zip(chunks, parts, strict=True)
            return np.concatenate(
                [bloom.probe(*chunk.value, part) for chunk, part in pairs]
            )

        return probe

    def _score_at_shards(self, docs: DataFrame, score_block: Callable) -> DataFrame:
        """Score texts by shuffling each block's distinct keys to the shards for lookup.

        A hot n-gram is requested only once per block. Under heavy load, shards are replicated
        across salt values (`lane`), which also bounds the number of requests per replica.
        """
        order = self.smoothing.order
        bloom = self.smoothing.bloom
        n_shards = self.n_shards
        n_bytes = _estimate_text_bytes(docs) + 1
        n_blocks = ceil(n_bytes / BLOCK_BYTES)
        load_factor = n_bytes * order / (n_shards * _TEXT_BYTES_PER_SHARD)
        n_salts = ceil(load_factor + n_blocks / _MAX_BUFFERED_KEYS)

        def build_requests(block: pa.Table) -> pa.Table:
            keys, _ = NGrams(block["text"].combine_chunks(), order).tally()
            requests = pa.table(_group_by_shard(n_shards, keys))
            return requests.append_column(
                "block", pa.repeat(block["block"][0], len(requests))
            )

        def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
            words = np.frombuffer(
                shard["bits"][0].as_py() if len(shard) else bytes(8), np.uint64
            )
            key_buffers = requests["keys"].to_pylist()
            keys = np.frombuffer(b"".join(key_buffers), np.uint64)
            levels = bloom.probe(words, np.array([0, len(words)]), keys).tobytes()
            offsets = lengths_to_offsets(
                [len(part) // keys.itemsize for part in key_buffers]
            )
            parts = pa.array(
                map(levels.__getitem__, map(slice, offsets, offsets[1:])), pa.binary()
            )
            return requests.select(["block", "shard"]).append_column("levels", parts)

        def compute_scores(block: pa.Table, responses: pa.Table) -> pa.Table:
            levels = np.frombuffer(
                b"".join(responses.sort_by("shard")["levels"].to_pylist()), "u1"
            )
            scores = score_block(lambda keys: levels, block["text"].combine_chunks())
            return block.select(["doc_id", "text_hash"]).append_column("score", scores)

        block = pmod(xxhash64("document"), lit(n_blocks)).alias("block")
        text = make_valid_utf8("text").alias("text")
        blocks = select_keyed_texts(docs).select(block, "document.*", text)
        requests = blocks.groupBy("block").applyInArrow(
            build_requests, "shard int, keys binary, block long"
        )
        salts = explode(sequence(lit(0).cast("bigint"), lit(n_salts - 1))).alias("lane")
        responses = (
            requests.withColumn("lane", col("block") % n_salts)
            .groupBy("shard", "lane")
            .cogroup(
                self.shards.select("shard", salts, "bits").groupBy("shard", "lane")
            )
            .applyInArrow(probe_shard, "block bigint, shard int, levels binary")
        )
        id_type = docs.schema["doc_id"].dataType.simpleString()
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(
                compute_scores, f"doc_id {id_type}, text_hash bigint, score double"
            )
            .select(struct("doc_id", "text_hash").alias("document"), "score")
        )


def _estimate_text_bytes(docs: DataFrame) -> int:
    """Estimate the total text size in bytes, including a small per-row overhead."""
    return docs.agg(F.sum(octet_length(null_to_empty()) + 16)).first()[0] or 0


def _merge_key_counts(partial_counts: Iterable[KeyCounts]) -> KeyCounts:
    keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = find_run_starts(keys)
    return keys[starts], np.add.reduceat(counts, starts, dtype=np.int64)


def _group_by_shard(
    n_shards: int, keys: np.ndarray, **extra_columns: np.ndarray
) -> dict:
    """Group ascending keys and their parallel arrays into columns with one row per shard."""
    shards = scale(keys, n_shards)
    starts = find_run_starts(shards)
    return {"shard": shards[starts].astype(np.int32)} | {
        name: [part.tobytes() for part in np.split(values, starts[1:])]
        for name, values in {"keys": keys, **extra_columns}.items()
    }


def _count_ngrams(
    order: int, n_shards: int, blocks: Iterator[pa.Array]
) -> Iterator[pa.RecordBatch]:
    def merge_into_batch(partial_counts: list[KeyCounts]) -> pa.RecordBatch:
        keys, counts = _merge_key_counts(partial_counts)
        return pa.record_batch(
            _group_by_shard(n_shards, keys, counts=counts.astype(np.uint32))
        )

    buffered = []
    for texts in blocks:
        buffered.append(NGrams(texts, order).tally())
        if sum(len(keys) for keys, _ in buffered) >= _MAX_BUFFERED_KEYS:
            yield merge_into_batch(buffered)
            buffered = []
    if buffered:
        yield merge_into_batch(buffered)


def _build_shard(
    bloom: LogFrequencyBloom, shard: int, batches: Iterator[pa.RecordBatch]
) -> pa.RecordBatch:
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for batch in batches:
        new_keys = np.frombuffer(b"".join(batch["keys"].to_pylist()), np.uint64)
        new_counts = np.frombuffer(b"".join(batch["counts"].to_pylist()), np.uint32)
        keys, counts = _merge_key_counts([(keys, counts), (new_keys, new_counts)])
    words = bloom.build(keys, counts)
    unigram_counts = counts[keys & 1 == 0]
    row = {
        "shard": np.int32(shard),
        "n_words": len(words),
        "n_tokens": int(unigram_counts.sum()),
        "n_distinct": len(unigram_counts),
        "bits": words.tobytes(),
    }
    return pa.RecordBatch.from_pylist([row])
