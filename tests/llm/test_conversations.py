"""The trie against one built from whole texts, on dialogues made up for the test."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickpulse.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def brute_force(rows):
    stored = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            stored[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    stored = {key: [turn[2:] for turn in sorted(turns)] for key, turns in stored.items()}
    members, below, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for conv_id, turns in stored.items():
        head = zlib.crc32(str(conv_id).encode()) % 9
        whole = tuple(stored.get(conv_id - conv_id % 5, [])[:head] + turns[head:])
        ends[whole].append(conv_id)
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(conv_id)
            below[whole[:depth]].update(whole[:d] for d in range(depth, len(whole) + 1))
    result = set()
    for node, convs in members.items():
        inside = below[node]
        result.add((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
            sum(len(other) == len(node) + 1 for other in inside), sum(len(below[other]) == 1 for other in inside),
            sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in inside if other),
            hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return result


def trie(frame):
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 9
    found = conversations.prefix_trie(frame, F.col("conv_id") - F.col("conv_id") % 5, head).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def dialogues():
    pick = random.Random(4)
    rows = []
    for conv_id in [*range(60), 1002, 1003, 2001]:
        for turn in range(pick.choice([1, 2, 5, 9, 12])):
            text = pick.choice(["Hello", "Hello", "où est-il ?", "", None, "x" * 500])
            rows.append((conv_id, turn or None, pick.choice(["user", "user", None]), text, "extra"))
    long = [(77, i, "user", str(i // 3), None) for i in range(400)]
    return rows + long + [(78, turn, role, text, None) for _, turn, role, text, _ in long] + [(None, 1, "user", "?", "")]


def test_trie_equals_whole_texts(spark, dialogues, monkeypatch):
    monkeypatch.setattr(conversations, "BLOCK", 16)
    frame = spark.createDataFrame(dialogues, SCHEMA).repartition(5)
    assert trie(frame) == brute_force(dialogues)


def test_colliding_fingerprints_are_noticed(spark, monkeypatch):
    """With bases of one, a sequence and its reverse have equal fingerprints."""
    seeds = []
    draw = conversations.bases
    monkeypatch.setattr(conversations, "bases", lambda seed: seeds.append(seed) or (draw(seed) if seed else [1] * 4))
    rows = [(5, 1, "user", "a", None), (5, 2, "user", "b", None), (10, 1, "user", "b", None), (10, 2, "user", "a", None)]
    assert trie(spark.createDataFrame(rows, SCHEMA)) == brute_force(rows)
    assert max(seeds) == 1


def test_repeated_rows_and_equal_turn_numbers(spark):
    rows = [(5, 1, "user", "Hello", None)] * 3 + [(6, 1, "user", "Hello", None)] * 12
    assert trie(spark.createDataFrame(rows, SCHEMA)) == brute_force(rows)


def test_no_conversations(spark):
    assert trie(spark.createDataFrame([], SCHEMA)) == set()
