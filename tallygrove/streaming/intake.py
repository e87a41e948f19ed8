"""Streaming jobs for intake messages, each of which contains one unlabelled record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallygrove.models.classifier import Classifier
from tallygrove.operators.encoding import field_cells
from tallygrove.operators.intake import newest_versions, validate_messages
from tallygrove.operators.records import filter_accepted, filter_rejected
from tallygrove.session import cached, materialize
from tallygrove.sources.incremental import IncrementalTable
from tallygrove.sources.storage import publish_file, read_file
from tallygrove.sources.tables import SCHEMAS, spread
from tallygrove.spec import CENSUS, TableSpec
from tallygrove.streaming.feed import StreamJob, deduplicate_stream


class ModelChangedError(ValueError):
    """Raised when a scoring stream is restarted with a different model."""


def _quarantine_table(spark: SparkSession, state_path: str) -> IncrementalTable:
    """Return the deduplicated table of invalid messages and their rejection reasons."""
    schema = "message_id bigint, reason string, field string, value string"
    return IncrementalTable(
        spark, f"{state_path}/quarantine", schema, lambda df: df.distinct()
    )


class RecordUpsert(StreamJob):
    """Upsert the latest valid version of each record into a typed table.

    The result does not depend on batching, message order or duplicate deliveries, so this job
    needs no deduplication state.
    """

    input_schema = SCHEMAS["census_intake"]

    def __init__(
        self, spark: SparkSession, state_path: str, spec: TableSpec = CENSUS
    ) -> None:
        super().__init__(spark, state_path)
        self.spec = spec.unlabelled()
        columns = ["record_id bigint", "message_id bigint", "sent_at timestamp_ntz"]
        columns += [
            f"`{n}` {'double' if n in spec.numeric else 'string'}"
            for n in self.spec.names
        ]
        self.records = IncrementalTable(
            spark, f"{state_path}/records", ", ".join(columns), newest_versions
        )
        self.quarantine = _quarantine_table(spark, state_path)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.drop("received_at")

    def store(self, batch_key: str, batch_df: DataFrame) -> bool:
        with cached(
            validate_messages(spread(batch_df), self.spec, require_record_id=True)
        ) as validated_df:
            self.quarantine.apply(
                batch_key, filter_rejected(validated_df, ["message_id"]).distinct()
            )
            return self.records.apply(
                batch_key, newest_versions(filter_accepted(validated_df))
            )

    def result(self) -> DataFrame:
        return self.records.read()


class MessageScoring(StreamJob):
    """Score each valid message exactly once with the model at `model_path`, producing
    `(message_id, record_id, score, prediction)`. A state directory is pinned to its first model.
    """

    input_schema = SCHEMAS["census_intake"]

    def __init__(self, spark: SparkSession, state_path: str, model_path: str) -> None:
        super().__init__(spark, state_path)
        self.classifier = Classifier.load(spark, model_path)
        identity = self.classifier.identity()
        identity_path = f"{state_path}/model-identity"
        if (
            not publish_file(spark, identity_path, identity)
            and read_file(spark, identity_path) != identity
        ):
            raise ModelChangedError(f"{state_path} holds the scores of another model")
        schema = "message_id bigint, record_id bigint, score double, prediction double"
        self.scores = IncrementalTable(spark, f"{state_path}/scores", schema)
        self.quarantine = _quarantine_table(spark, state_path)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        messages = stream_df.select("message_id", "record_id", "value")
        return validate_messages(
            deduplicate_stream(messages, "message_id"), self.classifier.spec
        )

    def store(self, batch_key: str, batch_df: DataFrame) -> bool:
        with cached(batch_df):
            self.quarantine.apply(batch_key, filter_rejected(batch_df, ["message_id"]))
            scores = self.classifier.predict(
                filter_accepted(batch_df), ["message_id", "record_id"]
            )
            return self.scores.apply(batch_key, scores)

    def result(self) -> DataFrame:
        return self.scores.read()


class UnseenCategories(StreamJob):
    """Track `(field, value, n_messages, first_seen, last_seen)` for categories that occur in valid
    messages but not in the training data. These indicate that the model needs retraining.
    """

    input_schema = SCHEMAS["census_intake"]

    def __init__(
        self,
        spark: SparkSession,
        state_path: str,
        training_df: DataFrame,
        spec: TableSpec = CENSUS,
    ) -> None:
        super().__init__(spark, state_path)
        self.spec = spec
        self.known = materialize(field_cells(training_df, spec.categorical).distinct())
        schema = (
            "field string, value string, n_messages bigint, first_seen timestamp_ntz, "
            "last_seen timestamp_ntz"
        )
        self.unseen = IncrementalTable(
            spark, f"{state_path}/unseen", schema, _merge_category_stats
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        messages = deduplicate_stream(
            stream_df.drop("record_id", "sent_at"), "message_id"
        )
        records = filter_accepted(validate_messages(messages, self.spec))
        category_values = field_cells(records, self.spec.categorical, ["received_at"])
        return category_values.filter(col("value").isNotNull())

    def store(self, batch_key: str, batch_df: DataFrame) -> bool:
        received_at = col("received_at")
        category_stats = _merge_category_stats(
            batch_df.withColumns(
                {
                    "n_messages": lit(1),
                    "first_seen": received_at,
                    "last_seen": received_at,
                }
            )
        )
        return self.unseen.apply(
            batch_key, category_stats.join(self.known, ["field", "value"], "left_anti")
        )

    def result(self) -> DataFrame:
        return self.unseen.read()


def _merge_category_stats(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("field", "value").agg(
        F.sum("n_messages").alias("n_messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
