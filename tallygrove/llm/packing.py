"""Pack documents into fixed-length training sequences, keeping similar documents adjacent.

A document's tokens are hashed into a count vector, which is projected to a few dimensions and
mapped to a Hilbert curve. Documents are range-sorted by curve key, concatenated and split every
`sequence_length` tokens, so only the final sequence needs padding.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from tallygrove.llm.batches import (
    WordCache,
    Words,
    iter_block_slices,
    expand_ranges,
    map_texts,
    lengths_to_offsets,
)
from tallygrove.llm.documents import document_key
from tallygrove.operators.ranking import with_running_sums
from tallygrove.session import store

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, curve_key bigint, token_ids binary"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
_IS_PUNCTUATION = bytes(byte in b"!#$%&*,.?" for byte in range(256))


def compute_hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return each point's Hilbert curve index on a grid of `2**bits` cells per axis.

    This follows Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = points.T.astype(np.int64)
    levels = [1 << level for level in range(bits - 1, 0, -1)]
    for level in levels:
        for axis in axes:
            is_set = (axis & level) != 0
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_set, level - 1, swap_mask)
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros(len(points), np.int64)
    for level in levels:
        flip_mask ^= np.where(axes[-1] & level, level - 1, 0)
    keys = np.zeros(len(points), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes ^ flip_mask:
            keys = keys << 1 | (axis >> bit & 1)
    return keys


@dataclass(frozen=True)
class HilbertCurve:
    """Parameters for mapping documents to Hilbert curve keys."""

    buckets: int = 1024
    dimensions: int = 6
    bits: int = 10
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.dimensions * self.bits < 64:
            raise ValueError(
                "a curve key has dimensions x bits binary digits, at most 63"
            )

    def keys(self, documents: Sequence[np.ndarray], vocabulary_size: int) -> np.ndarray:
        """Return the curve key for each document, given as a non-empty array of token ids."""
        rng = np.random.default_rng(self.seed)
        projection = rng.standard_normal((self.buckets, self.dimensions))
        bucket_ids = rng.integers(self.buckets, size=vocabulary_size)
        counts = np.array(
            [np.bincount(bucket_ids[ids], None, self.buckets) for ids in documents]
        )
        # Square roots of relative frequencies form a unit vector and downweight frequent tokens.
        vectors = np.sqrt(counts / counts.sum(axis=1, keepdims=True))
        # A projected unit vector is standard normal; this logistic function approximates its CDF.
        uniform = 1 / (1 + np.exp(-1.7 * np.einsum("db,bp->dp", vectors, projection)))
        cells = np.minimum(uniform * 2**self.bits, 2**self.bits - 1)
        return compute_hilbert_keys(cells, self.bits)


class DocumentEncoder:
    """Encodes texts as token ids, appending `end_id` to each text.

    Each distinct word is encoded only once if a probe string confirms that the tokenizer marks
    word ends, ignores case and whitespace, and splits on punctuation.
    """

    _PROBE = "Two  words,\nthen MORE!\t 12 éclairs' a# b$ c% d& e* f? end... "

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.vocabulary_size = max(self._tokenizer.get_vocab_size(), end_id + 1)
        self.id_type = (
            np.dtype("<u2") if self.vocabulary_size <= 2**16 else _TOKEN_ID_DTYPE
        )
        self._end = np.array([end_id], self.id_type)
        self._memo = WordCache()
        self._ends_word = np.zeros(self.vocabulary_size, bool)
        self._works_by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
            encoded_probe = self._encode_by_word(pa.array([self._PROBE]))
            self._works_by_word = encoded_probe == [self._ids(self._PROBE).tobytes()]

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if self._works_by_word:
            encoded = (
                np.frombuffer(ids, self.id_type) for ids in self._encode_by_word(texts)
            )
        else:
            encoded = map(self._ids, texts.to_pylist())
        return [np.concatenate([ids, self._end]) for ids in encoded]

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type)

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        words = Words.split(_detach_punctuation(texts))
        raw_words = words.distinct
        normalized = pc.if_else(
            pc.utf8_is_alpha(raw_words), pc.ascii_lower(raw_words), raw_words
        )
        forms = pc.dictionary_encode(normalized)
        encoded = self._memo.apply(self._encode_words, forms.dictionary).take(
            forms.indices
        )
        per_text = pa.LargeListArray.from_arrays(
            lengths_to_offsets(words.count_per_text()), encoded.take(words.codes)
        )
        return pc.binary_join(per_text, pa.scalar(b"", encoded.type)).to_pylist()

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words, batching the alphabetic ones and splitting at end-of-word tokens."""
        alphabetic = [word for word in words if word.lower().isalpha()]
        ids = self._ids(" ".join(alphabetic))
        ends = ((np.flatnonzero(self._ends_word[ids]) + 1) * ids.itemsize).tolist()
        parts = map(ids.tobytes().__getitem__, map(slice, [0, *ends], ends))
        ids_by_word = (
            dict(zip(alphabetic, parts, strict=True))
            if len(ends) == len(alphabetic)
            else {}
        )
        encoded = [ids_by_word.get(word) or self._ids(word).tobytes() for word in words]
        return pa.array(encoded, pa.large_binary())


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    curve: HilbertCurve = HilbertCurve(),
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Every token belongs to exactly one piece. A piece covers `length` of the `doc_tokens` tokens
    in `doc_id`, beginning at `start`, and is placed at `offset` in `sequence_id`. `token_ids`
    stores the tokens as little-endian unsigned 32-bit integers. Sequences are numbered
    consecutively from 0, and the result is independent of partitioning.

    A null or empty text encodes to just `end_id`. A long text spans as many sequences as needed.
    Ties in `curve_key` are broken by id, nulls first, and duplicate rows are packed separately.

    Args:
        tokenizer_path: path to a `tokenizers` JSON file on the driver.
    """
    if sequence_length < 1:
        raise ValueError("a sequence needs room for at least one token")
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    tokens = map_texts(
        "text",
        lambda: partial(_encode_block, DocumentEncoder(tokenizer.value, end_id), curve),
        "curve_key bigint, doc_tokens bigint, ids binary",
    )
    encoded = store(
        docs.select(document_key(), tokens.alias("tokens")).select(
            monotonically_increasing_id().alias("row"), "document", "tokens.*"
        ),
        "tokens",
    )
    # Sort only keys and lengths, so token ids are shuffled just once, in the join with positions.
    sort_columns = ["curve_key", "document", "row"]
    positions = with_running_sums(
        encoded.drop("ids"), sort_columns, ["doc_tokens"]
    ).select("row", (col("running_doc_tokens") - col("doc_tokens")).alias("position"))
    doc_id = col("document.doc_id").cast("bigint").alias("doc_id")
    positioned_docs = encoded.join(positions.hint("merge"), "row").select(
        doc_id, "curve_key", "doc_tokens", "position", "ids"
    )
    return positioned_docs.mapInArrow(
        partial(_split_into_pieces, sequence_length), _PIECE_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its `n_tokens`, `token_ids`, `doc_ids` and `offsets`.

    The number of pieces collected per group is bounded by the sequence length.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        aggregate("pieces.token_ids", lit(b""), lambda a, b: concat(a, b)).alias(
            "token_ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _detach_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before punctuation that follows an ASCII letter, to reduce distinct words."""
    contents = texts.cast(pa.large_binary()).to_pylist()
    joined = b"".join(contents)
    data = np.frombuffer(joined, np.uint8)
    punct_positions = np.flatnonzero(
        np.frombuffer(joined.translate(_IS_PUNCTUATION), bool)
    )
    insert_at = punct_positions[(data[punct_positions - 1] | 0x20) - ord("a") < 26]
    offsets = lengths_to_offsets(list(map(len, contents)))
    buffers = offsets + np.searchsorted(insert_at, offsets), np.insert(
        data, insert_at, ord(" ")
    )
    return pa.LargeStringArray.from_buffers(len(texts), *map(pa.py_buffer, buffers))


def _encode_block(
    encoder: DocumentEncoder, curve: HilbertCurve, texts: pa.Array
) -> pa.StructArray:
    documents = encoder.encode(texts)
    columns = {
        "curve_key": pa.array(curve.keys(documents, encoder.vocabulary_size)),
        "doc_tokens": pa.array(map(len, documents), pa.int64()),
        "ids": pa.array([ids.tobytes() for ids in documents], pa.binary()),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _split_into_pieces(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents at multiples of `length`, based on their `position` in the token stream."""
    for batch in batches:
        for block_slice in iter_block_slices(batch["ids"]):
            yield _split_block(length, batch[block_slice])


def _split_block(length: int, block: pa.RecordBatch) -> pa.RecordBatch:
    doc_starts = block["position"].to_numpy()
    sizes = block["doc_tokens"].to_numpy()
    n_pieces = (doc_starts + sizes - 1) // length - doc_starts // length + 1
    doc_idx = np.repeat(np.arange(len(block)), n_pieces)
    sequence_ids = expand_ranges(doc_starts // length, n_pieces)
    piece_starts = np.maximum(sequence_ids * length, doc_starts[doc_idx])
    lengths = (
        np.minimum((sequence_ids + 1) * length, (doc_starts + sizes)[doc_idx])
        - piece_starts
    )

    id_bytes = b"".join(block["ids"].to_pylist())
    ids = np.frombuffer(id_bytes, f"<u{len(id_bytes) // sizes.sum()}").astype(
        _TOKEN_ID_DTYPE
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"].take(doc_idx),
            "start": piece_starts - doc_starts[doc_idx],
            "length": lengths,
            "doc_tokens": sizes[doc_idx],
            "sequence_id": sequence_ids,
            "offset": piece_starts % length,
            "curve_key": block["curve_key"].take(doc_idx),
            "token_ids": [
                piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])
            ],
        }
    )
