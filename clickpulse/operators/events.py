"""Messages to typed events: decode, parse, time, lenient typing, enrichment.

Landed messages can repeat: a redelivered message appears again with the
same partition and offset. Copies are identical rows, so a message is
parsed first and deduplicated afterwards; the dedup shuffle then carries a
handful of typed columns instead of the raw payload (which can hold
kilobytes of extra fields).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.functions.event_time import parse_iso_time
from clickpulse.functions.json_fields import (
    EVENT_FIELDS,
    lenient_payload,
    lenient_price,
    lenient_timestamp,
    reject_reason,
    strict_event,
)

MESSAGE_KEY = ["partition_id", "msg_offset"]


def parse_distinct(messages: DataFrame, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a row-wise ``parse`` to messages and keep one row per
    (partition_id, msg_offset).

    Rows landed under the same key are identical copies, and so are their
    parsed forms; columns that a query does not read never enter the shuffle.
    """
    return parse(messages).dropDuplicates(MESSAGE_KEY)


def value_text(value: Column) -> Column:
    """Message bytes as UTF-8 text (NULL stays NULL)."""
    return value.cast("string")


def decode_payload(messages: DataFrame) -> DataFrame:
    """Keep the message key and its UTF-8 text; drop broker metadata."""
    return messages.select(*MESSAGE_KEY, value_text(F.col("value")).alias("value_text"))


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each distinct message as its key and UTF-8 text."""
    return parse_distinct(messages, decode_payload)


def parse_events(frame: DataFrame, text_col: str = "value_text") -> DataFrame:
    """Strict typing of the payload into the five event columns.

    A field that does not fit its type is NULL, a JSON number given for a
    text field becomes the text it was sent as, extra fields are dropped and a payload that
    is not a JSON object yields NULLs; the row always stays.
    """
    others = [c for c in frame.columns if c != text_col]
    # As a column of its own the event is typed once, and not again for each field.
    parsed = frame.select(*others, strict_event(F.col(text_col)).alias("_event"))
    return parsed.select(*others, *[F.col("_event")[f].alias(f) for f in EVENT_FIELDS])


def parse_event_time(frame: DataFrame, src: str = "timestamp", dst: str = "event_ts") -> DataFrame:
    """Add the event time read from ISO-8601 text (NULL when unreadable)."""
    return frame.withColumn(dst, parse_iso_time(F.col(src)))


def strict_events(messages: DataFrame, with_time: bool = True, keep: list[str] | None = None) -> DataFrame:
    """Distinct messages typed strictly, optionally with ``event_ts``.

    ``keep`` names extra message columns (such as ``kafka_ts``) to carry.
    """
    extra = [F.col(c) for c in (keep or [])]

    def parse(frame: DataFrame) -> DataFrame:
        typed = parse_events(frame.select(*MESSAGE_KEY, *extra,
                                          value_text(F.col("value")).alias("value_text")))
        return parse_event_time(typed) if with_time else typed

    return parse_distinct(messages, parse)


def lenient_events(frame: DataFrame, text_col: str = "value_text") -> DataFrame:
    """Add the lenient typing of the payload and the reason to refuse it.

    The added columns are ``is_object``, ``user_id``, ``event_type``, ``product_id``,
    ``timestamp`` (text), ``price`` (double), ``price_ok``, ``event_ts`` and
    ``reason``. Each step is a column of its own, so that a payload is parsed once
    and not again wherever a field is used.
    """
    names = frame.columns
    is_object, event = lenient_payload(F.col(text_col))
    parsed = frame.select(*names, is_object.alias("is_object"), event.alias("_event"))
    price, price_ok = lenient_price(F.col("_event"))
    typed = parsed.select(*names, "is_object", "_event.user_id", "_event.event_type", "_event.product_id",
                          lenient_timestamp(F.col("_event")).alias("timestamp"), price.alias("price"),
                          price_ok.alias("price_ok"))
    timed = parse_event_time(typed)
    return timed.withColumn("reason", reject_reason(F.struct("is_object", "event_ts", "price_ok")))


def coerce_events(messages: DataFrame, with_reject_text: bool = False) -> DataFrame:
    """Lenient typing of each distinct message, with its reject reason.

    Columns: key, ``user_id``, ``event_type``, ``product_id``, ``timestamp``
    (text), ``price`` (double), ``price_ok``, ``is_object``, ``reason`` and,
    with ``with_reject_text``, ``value_text`` for refused messages only (so
    accepted payloads are not carried through the dedup).
    """
    def parse(frame: DataFrame) -> DataFrame:
        typed = lenient_events(decode_payload(frame))
        text = [F.when(F.col("reason").isNotNull(), F.col("value_text")).alias("value_text")]
        return typed.select(*MESSAGE_KEY, "user_id", "event_type", "product_id", "timestamp", "price", "price_ok",
                            "is_object", "reason", *(text if with_reject_text else []))

    return parse_distinct(messages, parse)


def split_rejects(coerced: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split lenient-typed messages into (accepted, rejected with reason)."""
    accepted = coerced.filter(F.col("reason").isNull()).select(
        *MESSAGE_KEY, "user_id", "event_type", "product_id", "timestamp", "price")
    rejected = coerced.filter(F.col("reason").isNotNull())
    return accepted, rejected


def enrich(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left equi-join of events with the catalog on exact ``product_id``.

    Every matching catalog row yields a row, so a repeated catalog key
    repeats its events; an unknown or NULL product gets a NULL category.
    Spark broadcasts the catalog while it is under the session's byte
    threshold; beyond it the join shuffles and skewed products are split.
    """
    dim = catalog.select("product_id", "category")
    return events.join(dim, on="product_id", how="left")
