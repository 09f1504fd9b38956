"""Classification of uploaded files and their elements."""

import datetime as dt
import json

from clickpulse.operators.uploads import upload_elements, upload_file_events, upload_file_status
from clickpulse.schemas import UPLOAD_FILES

T0 = dt.datetime(2026, 2, 1)

# Made-up file bodies: arrays, an empty array, an object, text after JSON,
# a truncated array, and a repeated upload of the same path and body.
FILES = [
    (1, "a", T0, '[{"a":1}] junk', "invalid_json", 0, None),
    (2, "b", T0, '[{"a":1},{"b":"2"}]', "ok", 2, None),
    (3, "c", T0, "[]", "empty", 0, None),
    (4, "d", T0, '{"a":1}', "not_array", 0, None),
    (5, "e", T0, '{"a":1} x', "invalid_json", 0, None),
    (6, "f", T0, '[{"a":1}', "invalid_json", 0, None),
    (7, "g", T0, " [ ]\n", "empty", 0, None),
    (9, "i", T0, '[{"a":1,"a":2}]', "ok", 1, None),
    (10, "j", T0, '[1,2] x]', "invalid_json", 0, None),
    (11, "k", T0, "['a']", "invalid_json", 0, None),
    (12, "l", T0, '"a"', "not_array", 0, None),
    (13, "m", T0, "[1]]", "invalid_json", 0, None),
    (14, "n", T0, "", "invalid_json", 0, None),
    (8, "b", T0 + dt.timedelta(hours=1), '[{"a":1},{"b":"2"}]', "ok", 2, 2),
]


def test_status_elements_and_repeats(spark):
    frame = spark.createDataFrame([f[:4] for f in FILES], UPLOAD_FILES)
    got = {r.file_id: (r.status, r.elements, r.repeat_of) for r in upload_file_status(frame).collect()}
    assert got == {f[0]: f[4:] for f in FILES}


def test_elements_keep_order_and_types(spark):
    frame = spark.createDataFrame([f[:4] for f in FILES], UPLOAD_FILES)
    rows = sorted((r.file_id, r.pos, r.value) for r in upload_elements(frame).collect())
    assert rows == [(2, 0, '{"a":1}'), (2, 1, '{"b":"2"}'), (8, 0, '{"a":1}'), (8, 1, '{"b":"2"}'),
                    (9, 0, '{"a":1,"a":2}')]


def test_elements_of_every_kind_stay_equal(spark):
    # Made-up elements: text that reads as JSON must stay text.
    body = [12, 7.5, "12", "abc", "", None, True, "null", "q\"\n\u00e9", {"b": 1, "a": "x"}, [1, [2, "3"]], {},
            '{"user_id":"U1"}', {"user_id": "U2", "price": 4}]
    frame = spark.createDataFrame([(1, "a", T0, json.dumps(body, indent=1))], UPLOAD_FILES)
    rows = sorted((r.pos, r.value) for r in upload_elements(frame).collect())
    assert [json.loads(value) for _, value in rows] == body
    events = sorted((r.pos, r.user_id, r.price) for r in upload_file_events(frame).collect())
    assert events == [(i, None, None) for i in range(13)] + [(13, "U2", 4)]
