"""Monitor deployed classifiers using their scoring log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tallygrove.functions.metrics import Confusion
from tallygrove.operators.confusion import CONFUSION_CELLS, confusion_counts
from tallygrove.sources.incremental import IncrementalTable
from tallygrove.sources.tables import SCHEMAS
from tallygrove.streaming.feed import StreamJob


class DailyModelMetrics(StreamJob):
    """Maintain confusion matrix counts, `accuracy` and `f_measure` per model and `scored_at` date.

    Late records always update the metrics for their event date; there is no lateness limit.
    """

    input_schema = SCHEMAS["model_scores"]

    def __init__(self, spark: SparkSession, state_path: str) -> None:
        super().__init__(spark, state_path)
        schema = (
            "model string, day date, tp bigint, fp bigint, fn bigint, tn bigint, "
            "accuracy double, f_measure double"
        )
        self.metrics = IncrementalTable(
            spark, f"{state_path}/metrics", schema, _merge_daily_metrics
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        dated_df = stream_df.filter(col("scored_at").isNotNull())
        return dated_df.select(
            "model", to_date("scored_at").alias("day"), "label", "prediction"
        )

    def store(self, batch_key: str, batch_df: DataFrame) -> bool:
        return self.metrics.apply(
            batch_key, _with_rates(confusion_counts(batch_df, ["model", "day"]))
        )

    def result(self) -> DataFrame:
        return self.metrics.read()


def _with_rates(counts: DataFrame) -> DataFrame:
    matrix = Confusion.of_columns()
    return counts.withColumns({"accuracy": matrix.accuracy(), "f_measure": matrix.f1()})


def _merge_daily_metrics(metrics: DataFrame) -> DataFrame:
    return _with_rates(
        metrics.groupBy("model", "day").agg(
            *[F.sum(c).alias(c) for c in CONFUSION_CELLS]
        )
    )
