"""Time conversions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """Epoch seconds (a number) as a timestamp without zone, in UTC wall-clock time."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def epoch_text_to_ntz(text: Column) -> Column:
    """Epoch seconds written as text; null when the text is not an integer."""
    return epoch_seconds_to_ntz(text.try_cast("bigint"))
