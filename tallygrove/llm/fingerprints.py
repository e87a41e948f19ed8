"""Bottom-k sketches: the k smallest hashes of a text's distinct word shingles.

A sketch is a sorted `array<bigint>` holding a uniform sample of the shingles. All texts use the
same hash function, so sketches can be merged and compared. Estimates are exact below k shingles
and otherwise have a relative error of about 1/sqrt(k). Uses only built-in Spark functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    collect_list,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lpad,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallygrove.llm.columns import indices, bind_once, words
from tallygrove.operators.ranking import top_k_per_group

# Truncate hashes to 60 bits so they are non-negative and fit in 15 hex digits.
_HASH_BITS = 60
_HEX_DIGITS = _HASH_BITS // 4


@dataclass(frozen=True)
class BottomKSketcher:
    """Builds and compares bottom-k sketches with a fixed size and shingle length."""

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "a sketch needs at least two hashes and one word per shingle"
            )

    def sketch(self, text: Column | str) -> Column:
        """Build a text's sketch after lowercasing A-Z and tokenizing on ASCII whitespace.

        Text shorter than a shingle forms one shingle. Text that is null or has no words has none.
        """

        def hash_shingles(tokens: Column) -> Column:
            n_words = size(tokens)
            n_shingles = greatest(
                n_words - self.shingle_words + 1, least(n_words, lit(1))
            )
            return transform(
                indices(n_shingles),
                lambda i: shiftrightunsigned(
                    xxhash64(F.slice(tokens, i + 1, self.shingle_words)),
                    64 - _HASH_BITS,
                ),
            )

        return self._smallest(array_distinct(bind_once(words(text), hash_shingles)))

    def merge(self, a: Column | str, b: Column | str) -> Column:
        """Merge two sketches into the sketch of the union of their shingle sets."""
        return self._smallest(array_union(a, b))

    def distinct_count(self, sketch: Column | str) -> Column:
        """Estimate the distinct shingle count as (k - 1) / the normalized k-th smallest hash."""
        normalized_kth_hash = (get(sketch, self.k - 1) + 1.0) / float(2**_HASH_BITS)
        return coalesce((self.k - 1) / normalized_kth_hash, size(sketch).cast("double"))

    def resemblance(self, a: Column | str, b: Column | str) -> Column:
        """Estimate the Jaccard similarity, returning 1 if both sketches are empty."""
        return bind_once(
            self.merge(a, b),
            lambda union: _compute_containment(union, array_intersect(a, b)),
        )

    def containment(self, a: Column | str, b: Column | str) -> Column:
        """Estimate the fraction of shingles in `a` that are also in `b`, or 1 if `a` is empty.

        If `b` is full, only hashes up to its maximum are comparable. Returns null if `a` has no
        comparable hashes, which happens when its shingle set is much smaller than that of `b`.
        """
        comparable_hashes = bind_once(
            coalesce(get(b, self.k - 1), lit(2**_HASH_BITS)),
            lambda threshold: F.filter(a, lambda value: value <= threshold),
        )

        def estimate_containment(sample: Column) -> Column:
            return when(
                (size(sample) > 0) | (size(a) == 0), _compute_containment(sample, b)
            )

        return bind_once(comparable_hashes, estimate_containment)

    def sketch_documents(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, sketch, n_shingles)` per row, without deduplicating or shuffling."""
        sketches = docs.select("doc_id", self.sketch("text").alias("sketch"))
        return sketches.withColumn("n_shingles", self.distinct_count("sketch"))

    def merge_groups(self, sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Merge the `sketch` column within each group into `(*group_cols, sketch, n_shingles)`.

        Hashes are deduplicated and limited to k per group within each task before the final
        merge, so groups can be arbitrarily large.
        """
        hashes = sketches.select(
            *group_cols, explode_outer("sketch").alias("_hash")
        ).distinct()
        grouped = hashes.select(struct(*group_cols).alias("group"), "_hash")
        bottom_k = top_k_per_group(
            grouped, ["group"], [asc_nulls_last("_hash")], self.k
        )
        sketch = sort_array(collect_list("_hash")).alias("sketch")
        merged = bottom_k.groupBy("group").agg(sketch)
        return merged.select(
            "group.*", "sketch", self.distinct_count("sketch").alias("n_shingles")
        )

    def _smallest(self, distinct_hashes: Column) -> Column:
        return F.slice(sort_array(distinct_hashes), 1, self.k)


def sketch_to_hex(sketch: Column | str) -> Column:
    """Serialize a sketch as a string of fixed-width, uppercase hex values."""
    return array_join(transform(sketch, lambda h: lpad(F.hex(h), _HEX_DIGITS, "0")), "")


def sketch_from_hex(fingerprint: Column | str) -> Column:
    """Deserialize a sketch produced by `sketch_to_hex`."""
    hex_values = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hex_values, lambda digits: conv(digits, 16, 10).cast("bigint"))


def _compute_containment(sample: Column, reference: Column | str) -> Column:
    fraction = try_divide(size(array_intersect(sample, reference)), size(sample))
    return coalesce(fraction, lit(1.0))
