"""Personal data in texts: patterns propose spans, checksums confirm them, and
words nearby raise or lower their score.

Everything runs as DataFrame expressions within a row, without a shuffle. The
patterns hold only possessive repetitions and start where a run of their
characters starts, so that a long run is read once and needs no deep stack.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.columns import let, running_sums
from clickpulse.session import table_path

ACCEPTED = 0.5
NEAR = 40
SPANS = "array<struct<start: bigint, rank: int, end: bigint, kind: string, score: double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _mod_97(value: Column) -> Column:
    """The account number's letters count from A = 10; the remainder must be 1."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4)))
    places = F.transform(F.split(turned, ""), lambda x: F.conv(x, 36, 10).cast("int"))
    rest = F.aggregate(places, F.lit(0), lambda done, x: (done * F.when(x > 9, 100).otherwise(10) + x) % 97)
    return F.length(plain).between(15, 34) & (rest == 1)


def _always(value: Column) -> Column:
    return F.lit(True)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``score`` holds without any context; spans
    of a ``certain`` kind stay whatever the words nearby say."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    certain: bool = False


LOCAL = "A-Za-z0-9._%+-"
BYTE_PART = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = (
    # A match may follow the one before it at once, within the same run.
    Kind("email", rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _always, 0.9,
         "mail|contact|write", True),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda value: value.rlike(rf"^{BYTE_PART}(\.{BYTE_PART}){{3}}$"), 0.7, r"\bip\b|host|server|address|login", True),
    Kind("card", "[0-9](?:[ -]?[0-9])++", _luhn, 0.8, "card|visa|master|amex|payment|credit", True),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda value: F.length(_digits(value)).between(10, 15), 0.8,
         "phone|call|tel|mobile|fax|whatsapp", True),
    Kind("iban", "(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])", _mod_97, 0.8,
         "iban|account|bank|konto"),
    Kind("us_ssn", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", _always, 0.3,
         r"\bssn\b|social security"),
    Kind("local_phone", r"(?<![0-9+-])\(?[0-9]{3}\)?[ -][0-9]{3}[ -][0-9]{4}(?![0-9-])", _always, 0.3,
         r"phone|\bcall\b|\btel\b|mobile|\bfax\b"),
)
# Words that name numbers of other things.
OTHER_NUMBERS = r"order|invoice|version|isbn|serial|part no|ticket"


def _spans(kind: Kind, rank: int) -> Column:
    """The valid spans of one kind in ``text``; positions count characters."""
    pattern = F.lit(kind.pattern)

    def located(values: Column) -> Column:
        def scored(gaps: Column) -> Column:
            steps = F.transform(values, lambda value, i: (F.length(value) + F.length(gaps[i])).cast("bigint"))

            def built(ends: Column) -> Column:
                def span(value: Column, i: Column) -> Column:
                    near = F.concat_ws(" ", F.right(gaps[i], F.lit(NEAR)), F.left(gaps[i + 1], F.lit(NEAR)))
                    change = F.when(near.rlike(f"(?i){kind.context}"), 0.3).otherwise(0.0) - F.when(
                        near.rlike(f"(?i){OTHER_NUMBERS}"), 0.3).otherwise(0.0)
                    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.lit(kind.score) + change))
                    valid = F.when(kind.valid(value), F.struct(
                        (ends[i] - F.length(value)).alias("start"), F.lit(rank).alias("rank"), ends[i].alias("end"),
                        F.lit(kind.name).alias("kind"), F.round(score, 2).alias("score")))
                    return valid

                return F.filter(F.transform(values, span), lambda x: x.isNotNull() & (
                    F.lit(kind.certain) | (x["score"] >= ACCEPTED)))

            return let(running_sums(steps), built)

        return F.when(F.size(values) > 0, let(F.split("text", kind.pattern, -1), scored))

    found = F.regexp_extract_all("text", pattern, F.lit(0))
    return F.coalesce(let(found, located), F.array().cast(SPANS))


def personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, spans): the personal data of every text, by start and kind.

    A span has ``start`` and ``end`` (characters, the end exclusive), ``kind``,
    ``rank`` (the kind's place in KINDS) and ``score``. Spans of different kinds
    may overlap. Email addresses, IP addresses, card numbers and international
    phone numbers always stay; other kinds need a score of ACCEPTED.
    Every row gives a row, repeated ones too; a null or empty text has no
    spans; other columns are ignored.
    """
    found = documents.select("doc_id", *(
        _spans(kind, rank).alias(f"spans_{kind.name}") for rank, kind in enumerate(KINDS)))
    return found.select("doc_id", F.array_sort(F.concat(*(f"spans_{kind.name}" for kind in KINDS))).alias("spans"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in each document, as text, and how many there are."""
    found = personal_data(spark.read.parquet(table_path(data_dir, "documents")))
    certain = [kind.name for kind in KINDS if kind.certain]
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
    amount = lambda name: F.size(F.filter("spans", lambda x: x["kind"] == name)).cast("long").alias(f"n_{name}")
    return found.select(
        "doc_id", *(amount(name) for name in certain),
        F.sha2(listed(F.filter("spans", lambda x: x["kind"].isin(certain))).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))
