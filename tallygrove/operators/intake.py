"""Validate and deduplicate incoming messages.

Each message holds one unlabelled record and has `message_id`, `record_id`, `sent_at` and `value`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from tallygrove.operators.ranking import latest_per_key
from tallygrove.operators.records import validate
from tallygrove.spec import TableSpec


def validate_messages(
    messages: DataFrame, spec: TableSpec, require_record_id: bool = False
) -> DataFrame:
    """Validate messages against `spec`, excluding the label field.

    Blank messages are flagged as having too few fields. If `require_record_id` is set, otherwise
    valid messages with a null `record_id` get the reason 'no_record_id'.
    """
    validated = validate(messages, spec.unlabelled())
    if not require_record_id:
        return validated
    missing_id_reason = when(col("record_id").isNull(), "no_record_id")
    return validated.withColumn("reason", coalesce("reason", missing_id_reason))


def newest_versions(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by `record_id`, keeping the one with the latest `sent_at`.

    A null `sent_at` is treated as oldest, and ties go to the highest `message_id`.
    """
    return latest_per_key(messages, ["record_id"], ["sent_at", "message_id"])
