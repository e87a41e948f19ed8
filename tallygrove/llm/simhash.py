"""Near-duplicate detection and deduplication using SimHash fingerprints."""

from dataclasses import dataclass
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    struct,
)
from xxhash import xxh64_intdigest

from tallygrove.llm.batches import map_texts
from tallygrove.llm.components import connected_components
from tallygrove.llm.documents import document_key, pack_keyed_rows
from tallygrove.llm.pivot_search import PivotIndex, find_near_duplicate_edges
from tallygrove.operators.joins import broadcast_if_small, join_lookup
from tallygrove.session import materialize, store

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint, setting each bit found in over half the shingle XXH64 hashes.

    Words are split on ASCII whitespace with A-Z lowercased, and shingles are not deduplicated. A
    text shorter than `shingle_words` is a single shingle. Null or blank text has fingerprint 0.
    """
    return map_texts(text, lambda: partial(_fingerprint_block, shingle_words), "bigint")


def _fingerprint_block(shingle_words: int, texts: pa.Array) -> pa.Array:
    byte_strings = texts.cast(pa.large_binary()).to_pylist()
    majority_bits = np.array(
        [_compute_majority_bits(text, shingle_words) for text in byte_strings]
    )
    return pa.array(np.packbits(majority_bits).view(np.int64))


def _compute_majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


@dataclass(frozen=True)
class SimHashDedup:
    """Transitively groups documents whose fingerprints are within Hamming distance `max_distance`.

    Fingerprints are deduplicated before the search, so exact duplicates collapse to a single row.
    Blank texts share fingerprint 0 and are grouped like any others.

    Attributes:
        max_cell: maximum number of fingerprints searched together; does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    max_cell: int = 2048

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, fingerprint, component_id)` for every row.

        `component_id` is the group's smallest ID; it is null only if all IDs in the group are null.
        """
        return self._with_keepers(docs).select(
            "document.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near-duplicates, keeping the full row with the smallest ID in each group.

        If several rows share that ID and text, only one is kept.
        """
        groups_df = self._with_keepers(docs)
        status_df = groups_df.groupBy("document").agg(
            bool_or(col("document") == col("keeper")).alias("is_kept"),
            count("*").alias("n_rows"),
        )
        duplicates_df = status_df.filter(~col("is_kept") | (col("n_rows") > 1))
        duplicates_df = materialize(duplicates_df.drop("n_rows"))
        deduped_df = pack_keyed_rows(docs).join(
            broadcast_if_small(duplicates_df), "document", "anti"
        )
        repeated_keys_df = duplicates_df.filter("is_kept")
        if not repeated_keys_df.isEmpty():
            repeated_rows_df = pack_keyed_rows(docs).join(
                broadcast_if_small(repeated_keys_df), "document", "semi"
            )
            deduped_df = deduped_df.union(repeated_rows_df.dropDuplicates(["document"]))
        return deduped_df.select("row.*")

    def _with_keepers(self, docs: DataFrame) -> DataFrame:
        """Return `(fingerprint, document, keeper)`; `keeper` is the group's canonical document."""
        fingerprint = simhash("text", self.shingle_words).alias("fingerprint")
        fingerprints_df = store(
            docs.select(fingerprint, document_key()), "fingerprints"
        )
        sort_key = struct(isnull("document.doc_id").alias("lacks_id"), "document")
        agg_exprs = F.min(sort_key).alias("first"), count("*").alias("n_rows")
        distinct_df = materialize(
            fingerprints_df.groupBy("fingerprint").agg(*agg_exprs)
        )

        edges_df = find_near_duplicate_edges(
            distinct_df, PivotIndex(self.max_distance), self.max_cell
        )
        components_df = connected_components(edges_df).toDF("fingerprint", "component")
        # Most documents are in singleton groups and can be left out of the lookup table.
        duplicates_df = materialize(
            distinct_df.join(components_df.hint("merge"), "fingerprint", "left")
            .filter(isnotnull("component") | (col("n_rows") > 1))
            .withColumn("component", coalesce("component", "fingerprint"))
        )
        canonical_df = duplicates_df.groupBy("component").agg(
            F.min("first")["document"].alias("keeper")
        )
        lookup_df = join_lookup(duplicates_df, canonical_df, "component").select(
            "fingerprint", "keeper"
        )
        joined_df = join_lookup(fingerprints_df, lookup_df, "fingerprint")
        return joined_df.withColumn("keeper", coalesce("keeper", "document"))
