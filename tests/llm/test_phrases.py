"""Phrases against plain counting, on texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np

from clickpulse.llm import phrases

SCHEMA = "doc_id long, lang string, text string, count long"
WORDS = "new york city the of river ABBA Été 日本 long-word".split()


def brute_force(rows, least, reported):
    found = {}
    for _, lang, text, _ in rows:
        n, counts = found.setdefault(lang or "und", (Counter(), Counter()))
        lowered = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n["all"] += len(words)
            counts.update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    result = []
    for lang, (n, counts) in found.items():
        listed = []
        for phrase, a in counts.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(len(other) > len(phrase) and 100 * b >= 50 * a and phrase in (other[:2], other[1:])
                   for other, b in counts.items() if b >= least):
                continue
            score, _, l, r = min((1000000 * a * a // (counts[phrase[:k]] * counts[phrase[k:]]), k,
                                  counts[phrase[:k]], counts[phrase[k:]]) for k in range(1, len(phrase)))
            listed.append((-score, -a, " ".join(phrase).encode(), l, r))
        result += [(lang, rank, text.decode(), -a, l, r, n["all"], -score)
                   for rank, (score, a, text, l, r) in enumerate(sorted(listed)[:reported], 1)]
    return sorted(result)


def test_collocations_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 2000)
    pick = random.Random(9)
    rows = [(i, pick.choice(["en", "fr", None]), "".join(
        pick.choice(WORDS) + pick.choice([" ", " ", " ", "\t ", ". ", "\n", ","]) for _ in range(120)), None)
        for i in range(60)]
    rows += [(0, "en", None, None), (0, "en", "", None), (1, "de", "...", None), (2, "en", "x" * 5000, None),
             (3, None, "same same same " * 40, None), (4, "en", "end", None), (5, "en", "start", None)]
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), reported=25).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 10, 25)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_equal_partitions_are_counts():
    table = np.random.default_rng(3).integers(0, 6, (3000, 3))
    weights = np.random.default_rng(4).integers(1, 4, 3000)
    expected = Counter()
    for row, weight in zip(table.tolist(), weights.tolist()):
        expected[tuple(row)] += weight
    found = {tuple(row.tolist()): count for row, count in phrases.equal_partitions(table, weights, 25)}
    assert found == {row: count for row, count in expected.items() if count >= 25}
