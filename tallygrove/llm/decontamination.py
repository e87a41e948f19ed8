"""Detect benchmark contamination in training documents using a positional index.

A benchmark is a table of `(item_id, text)`. Each n-gram of `window` words in an item is searched
as a phrase. A shorter item is a single phrase, and an item that is null or has no words is skipped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    size,
    sort_array,
    transform,
    xxhash64,
    zeroifnull,
)

from tallygrove.llm.columns import indices, bind_once
from tallygrove.llm.documents import document_key, drop_documents
from tallygrove.llm.phrase_index import PhraseIndex, hash_terms
from tallygrove.operators.joins import join_lookup
from tallygrove.session import materialize, new_scratch_path

WINDOW_WORDS = 10


def find_overlaps(
    index: PhraseIndex, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return matches `(phrase_id, document, start, end)` and their sources `(phrase_id, item_id)`.

    N-grams are deduplicated across items before searching. See `PhraseIndex.search` for `slop`.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")

    def build_ngrams(terms: Column) -> Column:
        ngram_count = greatest(size(terms) - window + 1, least(size(terms), lit(1)))
        return transform(indices(ngram_count), lambda i: F.slice(terms, i + 1, window))

    ngrams = benchmark.select(
        "item_id", explode(bind_once(hash_terms("text"), build_ngrams)).alias("terms")
    ).withColumn("phrase_id", xxhash64("terms"))
    matches = index.search(ngrams.select("phrase_id", "terms").distinct(), slop)
    return matches, ngrams.select("phrase_id", "item_id").distinct()


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = 0,
    index: PhraseIndex | None = None,
) -> DataFrame:
    """Return `(doc_id, n_words, n_hit, item_ids, contaminated)` for every row of `docs`.

    `n_hit` counts the words covered by any match, and `item_ids` lists the sorted, distinct,
    non-null IDs of the matching items. Null or empty text has no words. Duplicate documents each
    get a row, while duplicate items count once. Pass `index` to reuse an existing index of `docs`.
    """
    index = index or _build_temp_index(docs)
    matches, sources = find_overlaps(index, benchmark, window, slop)
    matches = materialize(matches)

    window_spec = Window.partitionBy("document").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(col("end") - greatest("start", prev_max_end), lit(0))
    hit_counts = (
        matches.withColumn("n_hit", newly_covered)
        .groupBy("document")
        .agg(F.sum("n_hit").alias("n_hit"))
    )
    phrases = matches.select("document", "phrase_id").distinct()
    limit = index.broadcast_limit
    matched_items = (
        join_lookup(phrases, sources, "phrase_id", how="inner", broadcast_limit=limit)
        .groupBy("document")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
    )
    doc_stats = (
        index.document_lengths()
        .join(hit_counts.hint("merge"), "document", "left")
        .join(matched_items.hint("merge"), "document", "left")
    )
    return (
        docs.select(document_key())
        .join(doc_stats.hint("merge"), "document", "left")
        .select(
            "document.doc_id",
            zeroifnull("n_words").alias("n_words"),
            zeroifnull("n_hit").alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
            col("n_hit").isNotNull().alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows of `docs` that contain any benchmark n-gram, preserving all columns."""
    matches, _ = find_overlaps(_build_temp_index(docs), benchmark, window, slop)
    return drop_documents(docs, matches)


def _build_temp_index(docs: DataFrame) -> PhraseIndex:
    return PhraseIndex.build(docs, new_scratch_path(docs.sparkSession, "postings"))
