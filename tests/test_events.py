"""Typing of dirty messages on the strict and lenient paths, and enrichment."""

import datetime as dt

import pytest

from clickpulse.operators import events as ev
from clickpulse.operators import quality
from clickpulse.schemas import EVENT_MESSAGES

BASE = '"user_id":"U1","event_type":"purchase","product_id":"P3","timestamp":"2026-02-05T07:30:00Z"'

# Payloads made up for the test, each changing one thing in a valid event:
# (payload, strict price, strict event time set?, lenient reason, lenient price)
CASES = [
    ("{" + BASE + ',"price":300}', 300, True, None, 300.0),
    ("{" + BASE + ',"price":12.5}', None, True, None, 12.5),
    ("{" + BASE + ',"price":12.0}', None, True, None, 12.0),
    ("{" + BASE + ',"price":"12"}', None, True, None, 12.0),
    ("{" + BASE + ',"price":3000000000}', None, True, None, 3e9),
    ("{" + BASE + ',"price":"abc"}', None, True, "bad_price", None),
    ("{" + BASE + "}", None, True, None, None),
    ("{" + BASE + ',"price":5,"session":"s-1","ua":"' + "x" * 500 + '"}', 5, True, None, 5.0),
    ('{"user_id":"U1","timestamp":"nope","price":1}', 1, False, "bad_timestamp", 1.0),
    ('{"user_id":"U1","timestamp":1770216388936,"price":1}', 1, False, "bad_timestamp", 1.0),
    ("{}", None, False, "bad_timestamp", None),
    ("oops", None, False, "malformed_json", None),
    ("[" + "{" + BASE + "}]", None, False, "malformed_json", None),
    ('{"user_id":"U1","event_type":"purchase","product_id":"P10"', None, False, "malformed_json", None),
    ("{" + BASE + ',"price":7} trailing', None, False, "malformed_json", None),
    (" {" + BASE + ',"price":7}\n', 7, True, None, 7.0),
    ("{" + BASE + ',"price":7} oops}', None, False, "malformed_json", None),
    ("{" + BASE + "}{" + BASE + "}", None, False, "malformed_json", None),
    ("{'user_id':'U1','timestamp':'2026-02-05T07:30:00Z'}", None, False, "malformed_json", None),
    ("{" + BASE + ',"price":7}]', None, False, "malformed_json", None),
    ("{" + BASE + ',"price":7},1]', None, False, "malformed_json", None),
    ("{" + BASE + ',"price":NaN}', None, False, "malformed_json", None),
    ("{" + BASE + ',"price":true}', None, True, "bad_price", None),
    ("{" + BASE + ',"price":6,"price":7}', 7, True, None, 7.0),
    ('{"timestamp":"2026-02-05T07:30:00Z\\n"}', None, False, "bad_timestamp", None),
]


@pytest.fixture(scope="module")
def messages(spark):
    ts = dt.datetime(2026, 3, 31, 10, 0, 0)
    rows = [(0, i, ts, payload.encode()) for i, (payload, *_) in enumerate(CASES)]
    rows.append((0, 0, ts, CASES[0][0].encode()))  # a redelivered copy
    rows.append((1, 99, ts, None))
    return spark.createDataFrame(rows, EVENT_MESSAGES)


def test_strict_typing(messages):
    rows = {r.msg_offset: r for r in ev.strict_events(messages).collect() if r.partition_id == 0}
    assert len(rows) == len(CASES)
    for i, (_, price, has_time, *_rest) in enumerate(CASES):
        assert rows[i].price == price, i
        assert (rows[i].event_ts is not None) == has_time, i
    assert rows[0].event_ts == dt.datetime(2026, 2, 5, 7, 30)
    assert rows[11].user_id is None and rows[12].event_type is None


def test_number_in_text_field_keeps_its_text(spark):
    frame = spark.createDataFrame([(0, 1, None, b'{"user_id":7,"timestamp":"2026-02-01T06:20:48.063+02:00"}')],
                                  EVENT_MESSAGES)
    row = ev.strict_events(frame).first()
    assert row.user_id == "7"
    assert row.event_ts == dt.datetime(2026, 2, 1, 4, 20, 48, 63000)


@pytest.mark.parametrize("number", ["7.0", "7.50", "-1e3", "0.10E+2", "12", "9" * 50])
def test_both_typings_read_the_same_number_text(spark, number):
    frame = spark.createDataFrame([(0, 1, None, f'{{"user_id":{number}}}'.encode())], EVENT_MESSAGES)
    assert ev.strict_events(frame).first().user_id == number
    assert ev.coerce_events(frame).first().user_id == number


# Payloads made up for the test: (payload, strict user, lenient user)
TEXT_CASES = [
    ('{"user_id":true}', None, "true"),
    ('{"user_id":{"a":1.50}}', None, '{"a":1.5}'),
    ('{"user_id":[1]}', None, "[1]"),
    ('{"user_id":null,"event_type":1}', None, None),
    ('{"meta":{"user_id":1.50},"user_id":"2.50"}', "2.50", "2.50"),
    ('{"note":"\\"user_id\\": 3.10, 4","user_id" : 2.50 }', "2.50", "2.50"),
    ('{"user_id":7.5.0}', None, None),
    ('{"user_id":true,"event_type":[{"user_id":1}],"user_id":false}', None, "false"),
    ('{"user_id":"a","user_id":7.50}', "7.50", "7.50"),
    ('{"user_id":"\\u00e9 \\\\","event_type":5}', "é \\", "é \\"),
    ('{"list":[' + "1.5,\"a 1\"," * 50_000 + '0],"user_id":7.50}', "7.50", "7.50"),
    ('{"user_id":7.50', None, None),
]


def test_only_strings_and_numbers_are_strict_texts(spark):
    frame = spark.createDataFrame([(0, i, None, case[0].encode()) for i, case in enumerate(TEXT_CASES)], EVENT_MESSAGES)
    strict = {row.msg_offset: row.user_id for row in ev.strict_events(frame).collect()}
    lenient = {row.msg_offset: row.user_id for row in ev.coerce_events(frame).collect()}
    for i, (payload, strict_user, lenient_user) in enumerate(TEXT_CASES):
        assert (strict[i], lenient[i]) == (strict_user, lenient_user), payload[:80]


def test_lenient_reasons_and_prices(messages):
    coerced = {r.msg_offset: r for r in ev.coerce_events(messages).collect() if r.partition_id == 0}
    for i, (_, _, _, reason, price) in enumerate(CASES):
        assert coerced[i].reason == reason, i
        if reason is None:
            assert coerced[i].price == price, i


def test_accepted_plus_rejected_is_every_message(messages):
    accepted, rejected = ev.split_rejects(ev.coerce_events(messages))
    assert accepted.count() + rejected.count() == messages.select("partition_id", "msg_offset").distinct().count()


def test_enrichment_repeats_and_misses(spark):
    events = spark.createDataFrame([("P1", 1), ("P2", 2), (None, 3), ("p1", 4)], "product_id string, n int")
    catalog = spark.createDataFrame([("P1", "A"), ("P1", "B"), ("P3", "C")], "product_id string, category string")
    rows = sorted((r.n, r.category) for r in ev.enrich(events, catalog).collect())
    assert rows == [(1, "A"), (1, "B"), (2, None), (3, None), (4, None)]


def test_unmatched_products_are_exact(spark):
    events = spark.createDataFrame([("P1",), ("p1",), (" P1",), ("P9",), ("P9",), (None,)], "product_id string")
    catalog = spark.createDataFrame([("P1", "A")], "product_id string, category string")
    rows = sorted(tuple(r) for r in quality.unmatched_products(events, catalog).collect())
    assert rows == [(" P1", 1), ("P9", 2), ("p1", 1)]


def test_catalog_duplicate_keys(spark):
    catalog = spark.createDataFrame(
        [("P1", "A"), ("P1", "A"), ("P2", "A"), ("P2", "B"), ("P3", None), ("P3", "A"), ("P4", None),
         ("P4", None), ("P5", "A"), (None, "A"), (None, "B")], "product_id string, category string")
    rows = {r.product_id: (r.catalog_rows, r.categories, r.conflicting)
            for r in quality.catalog_duplicate_keys(catalog).collect()}
    assert rows == {"P1": (2, 1, False), "P2": (2, 2, True), "P3": (2, 1, True), "P4": (2, 0, False)}
