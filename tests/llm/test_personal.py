"""Spans against plain patterns. All names and numbers are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from clickpulse.llm import personal

SCHEMA = "doc_id long, text string, spans string, score double"


def luhn(digits):
    doubled = [int(x) * (1 + i % 2) for i, x in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def brute_force(text):
    text, spans = text or "", []
    checks = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: max(map(int, x.split("."))) <= 255),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(re.sub("[ -]", "", x)) <= 19 and luhn(
            re.sub("[ -]", "", x))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(re.sub("[^0-9]", "", x)) <= 15)]
    for rank, (kind, pattern, valid) in enumerate(checks):
        spans += [(x.start(), rank, x.end(), kind) for x in re.finditer(pattern, text) if valid(x[0])]
    return sorted(spans)


def found(spark, texts):
    frame = spark.createDataFrame([(i, text, None, None) for i, text in enumerate(texts)], SCHEMA)
    rows = personal.personal_data(frame).collect()
    return [[tuple(span) for span in row.spans] for row in sorted(rows, key=lambda row: row.doc_id)]


def test_base_spans_match_plain_patterns(spark):
    pick = random.Random(8)
    pieces = ["a.b@c-d.example", "@", ".", "..", "_x@y.z", "192.168.0.1", "300.1.1.1", "0001.2.3.255", "1.2.3", " ", "-",
              "4111 1111 1111 1111", "4111111111111112", "+49 (30) 123-4567", "+1", "😀é", "\n", "word", "5", "+"]
    texts = [None, "", *("".join(pick.choice(pieces) for _ in range(pick.randrange(1, 40))) for _ in range(400))]
    certain = {kind.name for kind in personal.KINDS if kind.certain}
    for text, spans in zip(texts, found(spark, texts)):
        assert [span[:4] for span in spans if span[3] in certain] == brute_force(text), text


def test_long_texts_are_read_once(spark):
    """Runs of a million characters, and a hundred thousand spans."""
    texts = ["x" * 1_000_000, "1" * 1_000_000, "a." * 500_000, "1." * 500_000, "a@b" + ".c" * 500_000, "1 " * 500_000,
             "+1" + " " * 1_000_000, "a@b.c é " * 100_000]
    sizes = [len(spans) for spans in found(spark, texts)]
    assert sizes == [0, 0, 0, 125_000, 1, 0, 0, 100_000]


def test_checksums_and_context_decide(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32 please", "IBAN GB83 WEST 1234 5698 7654 32 please",
             "my social security number is 123-45-6789", "part 123-45-6789 fits",
             "call me: 555 010 0199", "order 555 010 0199"]
    kinds = [[span[3] for span in spans] for spans in found(spark, texts)]
    assert kinds == [["iban"], [], ["us_ssn"], [], ["local_phone"], []]


def test_no_documents(spark):
    assert personal.personal_data(spark.createDataFrame([], SCHEMA)).select(F.size("spans")).count() == 0
