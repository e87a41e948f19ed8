"""A positional inverted index over a corpus, with exact phrase and proximity search.

As in search engines, the index is partitioned by document: each input split becomes one segment
with postings sorted by term. Building it therefore shuffles no postings, and even the most
frequent term is distributed as evenly as the documents. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_first,
    broadcast,
    col,
    collect_set,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallygrove.llm.columns import ALPHANUMERIC_WORD_PATTERN, words
from tallygrove.llm.documents import select_keyed_texts
from tallygrove.operators.joins import BROADCAST_LIMIT_BYTES, join_lookup, size_in_bytes
from tallygrove.operators.ranking import top_k_per_group
from tallygrove.session import materialize

# Number of rarest terms per phrase whose full posting lists are intersected. Postings for the
# remaining terms are then read only for the candidate documents.
_LEADING_TERMS = 2
_MAX_FILTER_TERMS = 256


def hash_terms(text: Column | str) -> Column:
    """Return a 64-bit hash per word (a run of a-z, digits and non-ASCII), ignoring ASCII case."""
    return transform(
        words(text, ALPHANUMERIC_WORD_PATTERN), lambda word: xxhash64(word)
    )


@dataclass(frozen=True)
class PhraseIndex:
    """A positional inverted index stored as Parquet.

    Attributes:
        postings: `(term, document, position)` for every word, with zero-based positions.
        broadcast_limit: maximum size in bytes of phrases or candidates to broadcast in joins
            with the postings. Above it the postings are shuffled, with frequent terms' posting
            lists and common phrases' candidates split across many tasks. The result is the same.
    """

    postings: DataFrame
    broadcast_limit: int = BROADCAST_LIMIT_BYTES

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PhraseIndex":
        """Index every word in `docs` and write the postings to a new directory at `path`."""
        tokens = posexplode(words("text", ALPHANUMERIC_WORD_PATTERN)).alias(
            "position", "word"
        )
        postings = (
            select_keyed_texts(docs)
            .select("document.*", "text")
            .select("doc_id", "text_hash", tokens)
            .select(xxhash64("word").alias("term"), "doc_id", "text_hash", "position")
        )
        postings.sortWithinPartitions("term").write.parquet(path, compression="zstd")
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        document = struct("doc_id", "text_hash").alias("document")
        return cls(spark.read.parquet(path).select("term", document, "position"))

    def document_lengths(self) -> DataFrame:
        """Return `(document, n_words)` for each document with at least one word."""
        lengths = self.postings.groupBy("document.doc_id", "document.text_hash").agg(
            (F.max("position") + 1).cast("bigint").alias("n_words")
        )
        return lengths.select(
            struct("doc_id", "text_hash").alias("document"), "n_words"
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return `(phrase_id, document, start, end)` for every match of every phrase.

        `phrases` must have a unique `phrase_id` and `terms` produced by `hash_terms`. A phrase
        matches at word `start` if its terms appear in order with at most `slop` intervening words
        in total. `end` is the exclusive end of the shortest such match, so a match is exact when
        `end - start` equals the phrase length. Matches may overlap. An empty phrase never matches.
        """
        if slop < 0:
            raise ValueError("slop cannot be negative")
        phrase_terms = materialize(
            phrases.select(
                "phrase_id",
                size("terms").alias("length"),
                posexplode("terms").alias("slot", "term"),
            )
        )
        postings = self._postings_of(phrase_terms.select("term").distinct())
        shift = explode(sequence(lit(0), lit(slop))).alias("shift")
        candidates = materialize(self._candidates(postings, phrase_terms, shift))

        expected = self._join(
            candidates, phrase_terms.select("*", shift), "phrase_id"
        ).withColumn("position", col("start") + col("slot") + col("shift"))
        pruned_postings = self._thinned(postings, candidates)
        matches = expected.join(
            pruned_postings.hint("merge"), ["document", "position", "term"]
        )
        # A group holds at most length x (slop + 1) entries.
        alignments = matches.groupBy("phrase_id", "document", "start", "length").agg(
            _find_earliest_alignment(collect_set(struct("slot", "shift"))).alias("last")
        )
        end = col("start") + col("length") + col("last.shift")
        return alignments.filter(col("last.slot") == col("length") - 1).select(
            "phrase_id", "document", "start", end.alias("end")
        )

    def _postings_of(self, terms: DataFrame) -> DataFrame:
        """Return postings for `terms`, pushing small term sets down to the scan to skip pages."""
        terms = materialize(terms)
        if len(term_rows := terms.take(_MAX_FILTER_TERMS + 1)) <= _MAX_FILTER_TERMS:
            return self.postings.filter(
                col("term").isin([row.term for row in term_rows])
            )
        return self._join(self.postings, terms, "term", "semi")

    def _candidates(
        self, postings: DataFrame, phrase_terms: DataFrame, shift: Column
    ) -> DataFrame:
        """Return `(phrase_id, document, start)` by intersecting the rarest terms' postings."""
        term_counts = self._join(
            phrase_terms, postings.groupBy("term").count(), "term", "left"
        )
        by_rarity = [asc_nulls_first("count"), "slot"]
        rarest = materialize(
            top_k_per_group(term_counts, ["phrase_id"], by_rarity, _LEADING_TERMS)
        )
        unmatched = rarest.filter(col("count").isNull()).select("phrase_id")
        leading = rarest.join(unmatched, "phrase_id", "anti").select(
            *phrase_terms.columns, shift
        )
        # Overlapping phrases share rare terms, so this set stays small even with many phrases.
        rare_postings = self._postings_of(leading.select("term").distinct())
        start = col("position") - col("slot") - col("shift")
        return (
            self._join(rare_postings, leading, "term")
            .filter(start >= 0)
            .groupBy("phrase_id", "document", start.alias("start"), "length")
            .count()
            .filter(col("count") >= least("length", lit(_LEADING_TERMS)))
            .select("phrase_id", "document", "start")
        )

    def _thinned(self, postings: DataFrame, candidates: DataFrame) -> DataFrame:
        """Filter postings to candidate texts if their hashes fit within the broadcast limit.

        Otherwise return all postings, since shuffling by text hash would send every duplicate of
        a text to the same task.
        """
        hashes = materialize(candidates.select("document.text_hash").distinct())
        if size_in_bytes(hashes) > self.broadcast_limit:
            return postings
        is_candidate = col("document.text_hash") == col("text_hash")
        return postings.join(broadcast(hashes), is_candidate, "semi")

    def _join(
        self, df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        return join_lookup(
            df, lookup, key, how=how, broadcast_limit=self.broadcast_limit
        )


def _find_earliest_alignment(matches: Column) -> Column:
    """Greedily match each slot at its earliest position and return the last `(slot, shift)`.

    The first slot must have shift 0, and shifts must be non-decreasing to preserve word order.
    """

    def advance(acc: Column, entry: Column) -> Column:
        in_order = when(entry.slot == 0, entry.shift == 0).otherwise(
            entry.shift >= acc.shift
        )
        return when((entry.slot == acc.slot + 1) & in_order, entry).otherwise(acc)

    initial = struct(lit(-1).alias("slot"), lit(0).alias("shift"))
    return aggregate(sort_array(matches), initial, advance)
