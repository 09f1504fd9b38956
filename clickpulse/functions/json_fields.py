"""Typing of JSON event payloads.

Two typings exist, as in the original pipeline:

* **strict** - the streaming ingest parses against a fixed schema with a
  32-bit integer price. Spark's JSON reader keeps the row, turns fields that
  do not fit into NULL and turns a message that is not a JSON object into a
  row of NULLs.
* **lenient** - the document consumer accepts a price given as any JSON
  number or as a string holding a decimal number, and keeps the timestamp as
  the original text. Both are parsed as VARIANT, so that their JSON type
  (string, number, null, ...) is known exactly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickpulse.schemas import STRICT_EVENT
from clickpulse.functions.event_time import parse_iso_time

TEXT_FIELDS = ["user_id", "event_type", "product_id", "timestamp"]
EVENT_FIELDS = [*TEXT_FIELDS, "price"]

# A decimal number written as text, blanks around it allowed.
DECIMAL_TEXT_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"

# Reasons for refusing a message, in the order they are checked.
REJECT_REASONS = ["malformed_json", "bad_timestamp", "bad_price"]


# An explicit option map keeps the optimizer from splitting one parse into a
# separate single-field parse per extracted field; the parsed struct is
# then computed once per row and shared by every field.
PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Text fields keep a number's text; the VARIANT fields keep their JSON type.
LENIENT_EVENT = "user_id: string, event_type: string, product_id: string, timestamp: variant, price: variant"

# What the JSON reader makes of a fraction, true, false, an object or an array in
# a text field. A string can look the same.
REWRITTEN = r"(?m)^(?:-?\d+\.\d+(?:E-?\d+)?$|true$|false$|[{\[])"

JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"

# A field that no payload has: it marks the end of what was added to a text.
END = "_end_of_payload"

# Takes the values that a typed parse has to leave out.
UNREAD = "_unread"


def single_value(text: Column) -> Column:
    """True when the text is one JSON value and nothing else.

    Spark's readers stop after the first value. Put into an array, a second
    value shows in the length; a bracket that closes the array early hides
    the element added after it.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed, F.lit(False))


def array_elements(text: Column) -> Column:
    """Elements of a JSON array, each as compact JSON text; NULL for any
    other text.

    Strings keep their quotes and ``null`` its name, so an element parses to
    the same value as in the array. In an array where some object repeats a
    field, the types of its plain elements are unknown: a string that reads as
    JSON itself then loses its quotes.
    """
    texts = F.when(single_value(text), F.from_json(text, "array<string>", PARSE_OPTIONS))
    values = F.from_json(text, "array<variant>", PARSE_OPTIONS)

    def typed(kinds: Column) -> Column:
        def element(value: Column, i: Column) -> Column:
            wrapped = F.to_json(F.struct(value.alias("v")))
            quoted = F.substr(wrapped, F.lit(len('{"v":') + 1), F.length(wrapped) - len('{"v":}'))
            is_string = F.coalesce(F.get(kinds, i), ~single_value(value))
            return F.when(value.isNull(), F.lit("null")).when(is_string, quoted).otherwise(value)

        return F.transform(texts, element)

    # The element types are found once per array: named inside the element's
    # own expression, the whole text would be parsed again for each element.
    are_strings = F.transform(values, lambda value: F.schema_of_variant(value) == "STRING")
    return F.element_at(F.transform(F.array(are_strings), typed), 1)


def valid_json(text: Column) -> Column:
    """True when the text is one valid JSON value of any kind."""
    return single_value(text) & F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>",
                                            PARSE_OPTIONS).isNotNull()


def whole_object(text: Column, fields: str) -> tuple[Column, Column]:
    """Parse a text as an object with ``fields``: whether it is one complete
    JSON object and nothing else, and the object.

    Spark's readers stop after the first value. Here the text is the first
    element of an array that a marker ends, so one parse shows both: other text
    after the object makes the array invalid, moves the marker or hides it.
    """
    marked = F.concat(F.lit("["), text, F.lit(f',{{"{END}":true}}]'))
    parsed = F.from_json(marked, f"array<struct<{fields}, {END}: boolean>>", PARSE_OPTIONS)
    complete = (F.size(parsed) == 2) & F.get(parsed, F.lit(1))[END] & text.rlike(r"^\s*\{")
    return F.coalesce(complete, F.lit(False)), F.get(parsed, F.lit(0))


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _field_start(names: list[str]) -> str:
    # Inside a string the quotes would be escaped, so only real fields match.
    return rf'("(?:{"|".join(names)})"\s*:\s*)'


def with_quoted_numbers(text: Column, names: list[str]) -> Column:
    """Put the numbers in the named fields of a payload in quotes. The JSON
    reader would write them anew: ``7.50`` as ``7.5``."""
    return F.regexp_replace(text, rf"{_field_start(names)}({JSON_NUMBER})(?=\s*[,}}])", '$1"$2"')


def without_other_values(text: Column, names: list[str]) -> Column:
    """Make the named fields null where they hold true, false, an object or an
    array, which the JSON reader would take for text; the value moves to a
    field that nothing reads."""
    return F.regexp_replace(text, rf"{_field_start(names)}(?=[tf{{\[])", f'$1null,"{UNREAD}":')


def _rewritten(event: Column, names: list[str]) -> Column:
    """True when one of the parsed texts can come from a value that is neither a
    string nor an integer. Few payloads have one, and these short texts are
    much faster to search than the payload."""
    return F.concat_ws("\n", *[event[name] for name in names]).rlike(REWRITTEN)


def strict_event(text: Column) -> Column:
    """Struct of the five event fields typed the strict way (PERMISSIVE); a
    payload that is not one JSON object gives NULL fields."""
    fields = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in STRICT_EVENT)
    complete, event = whole_object(text, fields)
    _, exact = whole_object(without_other_values(with_quoted_numbers(text, TEXT_FIELDS), TEXT_FIELDS), fields)
    return F.when(complete, F.when(_rewritten(event, TEXT_FIELDS), exact).otherwise(event))


def _json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def _is_json_number(type_name: Column) -> Column:
    return (type_name.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
            | type_name.startswith("DECIMAL"))


def lenient_payload(text: Column) -> tuple[Column, Column]:
    """Whether a payload is one JSON object, and that object (else NULL) with
    the price and the timestamp as VARIANT."""
    names = ["user_id", "event_type", "product_id"]
    is_object, plain = whole_object(text, LENIENT_EVENT)
    _, exact = whole_object(with_quoted_numbers(text, names), LENIENT_EVENT)
    return is_object, F.when(is_object, F.when(_rewritten(plain, names), exact).otherwise(plain))


def lenient_timestamp(event: Column) -> Column:
    """The timestamp's text, only when the JSON value is a string."""
    return F.when(_json_type(event["timestamp"]) == "STRING",
                  F.try_variant_get(event["timestamp"], "$", "string"))


def lenient_price(event: Column) -> tuple[Column, Column]:
    """The price as a double, and whether it is usable or absent."""
    price_type = _json_type(event["price"])
    price_text = F.try_variant_get(event["price"], "$", "string")
    price_is_text_number = (price_type == "STRING") & price_text.rlike(DECIMAL_TEXT_PATTERN)
    price = (F.when(_is_json_number(price_type), F.try_variant_get(event["price"], "$", "double"))
             .when(price_is_text_number, F.trim(price_text).try_cast("double")))
    return price, price_type.isNull() | (price_type == "VOID") | price.isNotNull()


def lenient_event(text: Column) -> Column:
    """Struct of the lenient typing of one payload.

    Fields: ``is_object``, ``user_id``, ``event_type``, ``product_id``,
    ``timestamp`` (text, only when the JSON value is a string), ``price``
    (double), ``price_ok`` (false when a price is present but unusable) and
    ``event_ts`` (the timestamp text read as an instant).
    """
    is_object, event = lenient_payload(text)
    timestamp = lenient_timestamp(event)
    price, price_ok = lenient_price(event)
    return F.struct(
        is_object.alias("is_object"),
        event["user_id"].alias("user_id"),
        event["event_type"].alias("event_type"),
        event["product_id"].alias("product_id"),
        timestamp.alias("timestamp"),
        price.alias("price"),
        price_ok.alias("price_ok"),
        parse_iso_time(timestamp).alias("event_ts"),
    )


def reject_reason(lenient: Column) -> Column:
    """First reason that refuses a lenient-typed message, NULL if accepted."""
    return (F.when(~lenient["is_object"], F.lit("malformed_json"))
            .when(lenient["event_ts"].isNull(), F.lit("bad_timestamp"))
            .when(~lenient["price_ok"], F.lit("bad_price")))
