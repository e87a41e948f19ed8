"""Document table helpers for join keys, filtering, text updates, holdout splits and sampling."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from tallygrove.llm.columns import null_to_empty
from tallygrove.operators.joins import broadcast_if_small
from tallygrove.session import materialize


def document_key() -> Column:
    """Build the `document` join key, which handles null IDs and IDs shared by different texts."""
    return struct("doc_id", xxhash64(null_to_empty()).alias("text_hash")).alias(
        "document"
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Return `(document, text)` for every row, replacing null text with an empty string."""
    return docs.select(document_key(), null_to_empty().alias("text"))


def pack_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return `(document, row)`, nesting all columns in `row` to avoid name collisions."""
    return docs.select(document_key(), struct("*").alias("row"))


def drop_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `document` key appears in `excluded`."""
    keys = broadcast_if_small(excluded.select("document").distinct())
    return pack_keyed_rows(docs).join(keys, "document", "left_anti").select("row.*")


def replace_text(
    packed_rows: DataFrame, rewrite: Callable[[Column], Column]
) -> DataFrame:
    """Unpack `pack_keyed_rows` output with rewritten text, updating `n_chars` if it changed."""
    rewritten = packed_rows.select("row", rewrite(col("row.text")).alias("text"))
    row = col("row").withField("text", col("text"))
    row_schema = packed_rows.schema["row"].dataType
    if "n_chars" in row_schema.names:
        is_unchanged = col("text").eqNullSafe(col("row.text"))
        n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
        row = row.withField("n_chars", n_chars.cast(row_schema["n_chars"].dataType))
    return rewritten.select(row.alias("row")).select("row.*")


def is_held_out(n_folds: int, fold: int) -> Column:
    """Flag rows as `held_out` if the ID string's CRC-32 maps to `fold`. False for null IDs."""
    assigned_fold = crc32(col("doc_id").cast("string")) % n_folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")


def sample_by_lowest_hash(df: DataFrame, row_hash: Column, limit: int) -> DataFrame:
    """Return the `limit` rows with the lowest `row_hash`, a 64-bit hash unique to each row.

    Prefilters on a generous hash threshold, as every task would otherwise emit `limit` rows.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(limit)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int = 42
) -> DataFrame:
    """Return `(doc_id, text, label)` for up to `limit` IDs from the `(doc_id, label)` table.

    IDs are sampled by hash, so the result is independent of partitioning. Labels other than
    0 and 1 are ignored, and an ID with both labels resolves to 1.
    """
    doc_ids = docs.select("doc_id").hint("merge")
    valid_labels = labels.filter(col("label").isin(0, 1)).join(
        doc_ids, "doc_id", "semi"
    )
    deduped_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    )
    sampled_labels = sample_by_lowest_hash(
        deduped_labels, xxhash64("doc_id", lit(seed)), limit
    )
    return docs.select("doc_id", null_to_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
