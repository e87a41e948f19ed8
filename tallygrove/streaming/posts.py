"""Streaming jobs that maintain frequency tables for post lines.

No watermark is used, because late data must always be counted. Totals are kept only in the output
table: each batch adds its partial counts, so its cost does not grow with the vocabulary.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from tallygrove.operators.frequencies import (
    bigram_counts,
    content_word_counts,
    sum_counts,
    word_counts,
)
from tallygrove.operators.ranking import desc_with_tiebreakers, top_k_per_group
from tallygrove.session import cached
from tallygrove.sources.incremental import IncrementalTable
from tallygrove.sources.tables import SCHEMAS, spread
from tallygrove.streaming.feed import StreamJob, deduplicate_stream


def _count_table(
    spark: SparkSession, state_path: str, term_col: str
) -> IncrementalTable:
    schema = f"{term_col} string, count bigint"
    return IncrementalTable(
        spark, f"{state_path}/counts", schema, lambda df: sum_counts(df, term_col)
    )


class WordCounts(StreamJob):
    """Maintain running `(word, count)` totals. Redelivered lines are counted again."""

    input_schema = SCHEMAS["post_lines"]

    def __init__(self, spark: SparkSession, state_path: str) -> None:
        super().__init__(spark, state_path)
        self.counts = _count_table(spark, state_path, "word")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("value")

    def store(self, batch_key: str, batch_df: DataFrame) -> bool:
        return self.counts.apply(batch_key, word_counts(spread(batch_df)))

    def result(self) -> DataFrame:
        return self.counts.read()


class BigramCounts(StreamJob):
    """Maintain running `(bigram, count)` totals over lines deduplicated by `line_id`."""

    input_schema = SCHEMAS["post_lines"]

    def __init__(self, spark: SparkSession, state_path: str) -> None:
        super().__init__(spark, state_path)
        self.counts = _count_table(spark, state_path, "bigram")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(stream_df.select("line_id", "value"), "line_id")

    def store(self, batch_key: str, batch_df: DataFrame) -> bool:
        return self.counts.apply(batch_key, bigram_counts(batch_df))

    def result(self) -> DataFrame:
        return self.counts.read()


class DailyTopWords(StreamJob):
    """Maintain `(day, word, count, rank)` for the `top` content words per `posted_at` date.

    Full daily counts are retained, since late data can move any word into the top ranks. Each
    batch recomputes the rankings only for the days it affects, replacing their previous rankings.
    """

    input_schema = SCHEMAS["post_lines"]

    def __init__(
        self, spark: SparkSession, state_path: str, stop_words: DataFrame, top: int = 20
    ) -> None:
        super().__init__(spark, state_path)
        self.stop_words = stop_words
        self.top = top
        schema = "day date, word string, count bigint"
        self.counts = IncrementalTable(
            spark, f"{state_path}/counts", schema, _merge_daily_counts
        )
        self.rankings = IncrementalTable(
            spark,
            f"{state_path}/rankings",
            f"{schema}, rank int, revision int",
            _filter_latest_revisions,
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        dated_df = stream_df.select(to_date("posted_at").alias("day"), "value")
        return dated_df.dropna()

    def store(self, batch_key: str, batch_df: DataFrame) -> bool:
        counts = content_word_counts(spread(batch_df), self.stop_words, by=["day"])
        # Sort by day before writing, so that the scan below can skip Parquet pages for other days.
        with cached(counts.sortWithinPartitions("day")) as new_counts:
            self.counts.apply(batch_key, new_counts)
            affected_days = [
                day for (day,) in new_counts.select("day").distinct().collect()
            ]
        totals = self.counts.read().filter(col("day").isin(affected_days))
        ranking = top_k_per_group(
            totals, ["day"], desc_with_tiebreakers("count", "word"), self.top
        )
        revision = len(self.counts.applied_batches())
        self.rankings.apply(batch_key, ranking.withColumn("revision", lit(revision)))
        return True

    def result(self) -> DataFrame:
        return self.rankings.read().drop("revision")


def _merge_daily_counts(counts: DataFrame) -> DataFrame:
    return sum_counts(counts, "day", "word").sortWithinPartitions("day")


def _filter_latest_revisions(rankings: DataFrame) -> DataFrame:
    is_latest = col("revision") == F.max("revision").over(Window.partitionBy("day"))
    return rankings.withColumn("is_last", is_latest).filter("is_last").drop("is_last")
