"""Exact token counts and a baseline unigram language model with add-k smoothing.

Texts are tokenized by lowercasing ASCII letters, splitting on ASCII whitespace and appending an
end token. A null or wordless text yields only the end token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from tallygrove.llm.batches import Words, map_texts, lengths_to_offsets, summarize_texts
from tallygrove.llm.documents import document_key
from tallygrove.session import store

# Words never contain spaces, so this token cannot collide with a word.
END_TOKEN = " "
SMOOTHING_PSEUDOCOUNT = 0.1

_MAX_BROADCAST_TOKEN_LENGTH = 32


def split_tokens(texts: pa.Array) -> Words:
    """Tokenize a batch of texts, appending the end token to each."""
    words = Words.split(pc.ascii_lower(texts))
    end_offsets = lengths_to_offsets(words.count_per_text())[1:]
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN], words.distinct.type)]),
        np.insert(words.codes, end_offsets, len(words.distinct)),
        np.insert(words.text_of_word, end_offsets, np.arange(len(texts))),
        len(texts),
    )


@dataclass(frozen=True)
class UnigramModel:
    """A `(token, count)` table with its total count `n_tokens` and vocabulary size `n_distinct`."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> "UnigramModel":
        """Fit the model by counting tokens across all rows."""
        partial_counts = summarize_texts(
            docs, _count_tokens, "token string, count bigint"
        )
        counts = store(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "tokens"
        )
        return cls(counts, *counts.agg(zeroifnull(F.sum("count")), count("*")).first())

    def score(
        self, docs: DataFrame, max_broadcast_tokens: int = 1_000_000
    ) -> DataFrame:
        """Return `(document, n_tokens, n_known, score)` per row; `score` is a log10 probability.

        Tokens with a relative frequency of at least 1 / `max_broadcast_tokens` are broadcast for
        a map-side lookup, which bounds the broadcast at `max_broadcast_tokens` entries. Only the
        remaining tokens, none of which is a hot key, go through a shuffle join with the counts.
        """
        frequent_counts = self.counts.filter(
            (col("count") >= self.n_tokens / max_broadcast_tokens)
            & (octet_length("token") <= _MAX_BROADCAST_TOKEN_LENGTH)
        )
        counts_bc = docs.sparkSession.sparkContext.broadcast(
            frequent_counts.toArrow().combine_chunks()
        )
        partial_sums = map_texts(
            "text",
            lambda: partial(_score_frequent_tokens, counts_bc.value),
            "n_tokens bigint, n_known bigint, log_counts double, rest array<string>",
        )
        partial_scores = store(
            docs.select(document_key(), partial_sums.alias("sums")).select(
                monotonically_increasing_id().alias("row"), "document", "sums.*"
            ),
            "rare-tokens",
        )
        rare_scores = (
            partial_scores.select("row", explode("rest").alias("token"))
            .join(self.counts.hint("merge"), "token")
            .groupBy("row")
            .agg(
                count("*").alias("n_rare"),
                F.sum(F.log10(col("count") + SMOOTHING_PSEUDOCOUNT)).alias("log_rare"),
            )
        )
        n_known = col("n_known") + zeroifnull("n_rare")
        score = (
            col("log_counts")
            + zeroifnull("log_rare")
            + (col("n_tokens") - n_known) * log10(SMOOTHING_PSEUDOCOUNT)
            - col("n_tokens")
            * log10(self.n_tokens + SMOOTHING_PSEUDOCOUNT * (self.n_distinct + 1))
        )
        return partial_scores.join(rare_scores.hint("merge"), "row", "left").select(
            "document", "n_tokens", n_known.alias("n_known"), score.alias("score")
        )


def _count_tokens(blocks: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
    for tokens in map(split_tokens, blocks):
        counts = np.bincount(tokens.codes, minlength=len(tokens.distinct))
        yield pa.record_batch({"token": tokens.distinct, "count": counts}).filter(
            counts > 0
        )


def _score_frequent_tokens(head: pa.Table, texts: pa.Array) -> pa.StructArray:
    tokens = split_tokens(texts)
    indices = pc.index_in(tokens.distinct, head["token"])
    counts = head["count"].take(indices).fill_null(0).to_numpy()
    n_tokens = tokens.count_per_text()
    n_known = tokens.sum_per_text(counts > 0).astype(np.int64)
    unmatched_tokens = tokens.distinct.take(tokens.codes[counts[tokens.codes] == 0])
    columns = {
        "n_tokens": n_tokens,
        "n_known": n_known,
        "log_counts": tokens.sum_per_text(
            np.log10(counts + SMOOTHING_PSEUDOCOUNT) * (counts > 0)
        ),
        "rest": pa.ListArray.from_arrays(
            lengths_to_offsets(n_tokens - n_known), unmatched_tokens
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))
