"""Event-time parsing.

Producers write ISO-8601 text. The accepted forms are a date, ``T`` (or,
for the event store, one blank), a time with optional fraction and an
optional ``Z`` or ``+hh:mm`` / ``-hh:mm`` offset; no offset means UTC.
Anything else, including epoch numbers, yields NULL. Parsing never fails a
job: the text is checked against the shape first and then converted with
``try_cast``, which also rejects impossible dates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an ISO-8601 date-time with a 'T' separator.
ISO_T_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
# The same, also allowing one blank instead of the 'T'.
ISO_T_OR_BLANK_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"


def _instant(text: Column) -> Column:
    # Text without an offset names a UTC time; an explicit 'Z' keeps the
    # conversion independent of the session time zone. Event times carry
    # millisecond precision, as producers write them.
    zoned = F.when(text.rlike(r"(Z|[+-]\d{2}:\d{2})$"), text).otherwise(F.concat(text, F.lit("Z")))
    return F.timestamp_millis(F.unix_millis(zoned.try_cast("timestamp")))


def parse_iso_time(text: Column) -> Column:
    """ISO-8601 text with a 'T' separator to a UTC timestamp, else NULL."""
    return F.when(text.rlike(ISO_T_PATTERN), _instant(text))


def parse_stored_time(text: Column) -> Column:
    """Like :func:`parse_iso_time`, also accepting a blank separator."""
    return F.when(text.rlike(ISO_T_OR_BLANK_PATTERN), _instant(text))
