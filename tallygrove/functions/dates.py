"""Date truncation helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import to_date, trunc


def get_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week. TIMESTAMP_NTZ ignores the session time zone."""
    return trunc(to_date(timestamp), "week")
