"""A prefix trie over rebuilt conversations.

A rebuilt conversation is a head of another conversation followed by a suffix
of its own. Its texts are never put together: each turn has a fingerprint, and
the fingerprint of a sequence is a sum that composes, so that the prefixes of a
rebuilt conversation follow from running sums over the stored turns:

    F(head + suffix) = F(head) + B**(length of head) * F(suffix)

in four prime fields at once. Prefixes with equal fingerprints are a node of
the trie. Every prefix also refers to the stored turn that it ends in; a node
whose members refer to different contents shows a collision, and the trie is
then built anew with other bases.

Sums over subtrees need no walk over the trie. A node belongs to the smallest
conversation that passes through it, and the nodes of a conversation are the
lower end of its path. A subtree's sum is therefore a sum over the members
of its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.joins import attach
from clickpulse.llm.storage import stage
from clickpulse.session import table_path

# The four largest primes below 2**31: products of remainders fit 64 bits.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
HALF = 31
LOW = (1 << HALF) - 1
LONGEST_HEAD = 8
# Turns per copy of a conversation's own row when the two are joined.
BLOCK = 1024
NODE = ["depth", "mark_a", "mark_b"]


def bases(seed: int) -> list[int]:
    """One base per prime."""
    return [int(x) for x in np.random.default_rng(seed).integers(1 << 20, 1 << 30, len(PRIMES))]


def _pack(lanes: list[int]) -> tuple[int, int]:
    return lanes[0] << HALF | lanes[1], lanes[2] << HALF | lanes[3]


def _compose(left: Column, power: Column, right: Column, minus: Column, pair: int) -> Column:
    """left + power * (right - minus) in the two fields that a column packs."""
    parts = []
    for lane in (0, 1):
        prime = F.lit(PRIMES[2 * pair + lane]).cast("long")
        take = (lambda x: F.shiftright(x, HALF)) if lane == 0 else (lambda x: x.bitwiseAND(F.lit(LOW)))
        change = (take(right) - take(minus) + prime) % prime
        parts.append((take(left) + take(power) * change) % prime)
    return F.shiftleft(parts[0], HALF).bitwiseOR(parts[1])


def stored_turns(conversations: DataFrame) -> DataFrame:
    """Each turn by its place in the order: conv_id, turn, ``size`` (bytes of
    the text) and the content's SHA-256 as two numbers of 60 bits."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256)
    number = lambda start: F.conv(F.substring(digest, start, 15), 16, 10).cast("long")
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").isNotNull().alias("numbered"), "turn",
        F.octet_length(text).cast("long").alias("size"), number(1).alias("ref_a"), number(16).alias("ref_b"),
        F.monotonically_increasing_id().alias("row"))


def _running(turns: DataFrame, base: list[int]) -> DataFrame:
    """Place, fingerprint and bytes of every prefix, counted from the first
    turn of the conversation in the same partition (``part``)."""
    primes = np.array(PRIMES, np.int64)

    def powers(exponents: np.ndarray) -> np.ndarray:
        result = np.ones((len(exponents), len(base)), np.int64)
        square, left = np.array(base, np.int64) % primes, exponents.copy()
        while left.any():
            result = np.where((left & 1)[:, None] == 1, result * square % primes, result)
            square, left = square * square % primes, left >> 1
        return result

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        open_id, done, marks, total = None, 0, np.zeros(len(base), np.int64), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, size, a, b = (batch.column(name).to_numpy() for name in ("conv_id", "size", "ref_a", "ref_b"))
            first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1]))
            runs = np.diff(np.append(first, len(ids)))
            goes_on = np.where(np.arange(len(ids)) < runs[0], ids[0] == open_id, False)
            place = np.arange(1, len(ids) + 1) - np.repeat(first, runs) + goes_on * done
            turn = np.stack([a >> 30, a & (1 << 30) - 1, b >> 30, b & (1 << 30) - 1], 1)
            sums = np.cumsum(turn * powers(place) % primes, 0)
            sizes = np.cumsum(size)
            before = np.vstack([np.zeros((1, len(base)), np.int64), sums])[first]
            sums = (sums - np.repeat(before, runs, 0) + goes_on[:, None] * marks) % primes
            sizes = sizes - np.repeat(np.append(0, sizes)[first], runs) + goes_on * total
            open_id, done, marks, total = ids[-1], place[-1], sums[-1], sizes[-1]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(ids), part, np.int64)), pa.array(ids), pa.array(place),
                pa.array(sums[:, 0] << HALF | sums[:, 1]), pa.array(sums[:, 2] << HALF | sums[:, 3]),
                pa.array(sizes), pa.array(size), pa.array(a), pa.array(b)],
                names=["part", "conv_id", "place", "mark_a", "mark_b", "total", "size", "ref_a", "ref_b"])

    order = ["conv_id", "numbered", "turn", "ref_a", "ref_b", "row"]
    return turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, "part long, conv_id long, place long, mark_a long, mark_b long, total long, size long, "
             "ref_a long, ref_b long")


def prefixes(turns: DataFrame, seed: int) -> DataFrame:
    """Place, fingerprint and bytes of every prefix of the stored conversations.

    A conversation may lie in several partitions. What each partition must add
    to its first conversation follows from one row per partition.
    """
    base = bases(seed)
    local = stage(_running(turns, base), "prefixes")
    last = F.max_by(F.struct("conv_id", "place", "mark_a", "mark_b", "total"), F.struct("conv_id", "place"))
    ends = local.groupBy("part").agg(F.min("conv_id").alias("first"), last.alias("last")).orderBy("part").collect()
    carried, conv_id, places, marks, total = [], None, 0, [0] * len(base), 0
    for end in ends:
        own = [end.last.mark_a >> HALF, end.last.mark_a & LOW, end.last.mark_b >> HALF, end.last.mark_b & LOW]
        if end.first == conv_id:
            powers = [pow(b, places, p) for b, p in zip(base, PRIMES)]
            carried.append((end.part, conv_id, places, total, *_pack(marks), *_pack(powers)))
        if end.last.conv_id == conv_id:
            marks = [(m + w * x) % p for m, w, x, p in zip(marks, powers, own, PRIMES)]
            places, total = places + end.last.place, total + end.last.total
        else:
            conv_id, places, marks, total = end.last.conv_id, end.last.place, own, end.last.total
    before = turns.sparkSession.createDataFrame(
        carried, "part long, conv_id long, places long, bytes long, a long, b long, power_a long, power_b long")
    none = F.lit(0).cast("long")
    moved = lambda x, pair: F.when(F.col("places").isNull(), F.col(f"mark_{x}")).otherwise(
        _compose(F.col(x), F.col(f"power_{x}"), F.col(f"mark_{x}"), none, pair)).alias(f"mark_{x}")
    return local.join(F.broadcast(before), ["part", "conv_id"], "left").select(
        "conv_id", (F.col("place") + F.coalesce("places", none)).alias("place"), moved("a", 0), moved("b", 1),
        (F.col("total") + F.coalesce("bytes", none)).alias("total"), "size", "ref_a", "ref_b")


def _rebuilt(stored: DataFrame, source: Column, head: Column) -> DataFrame:
    """One row per conversation: the prefixes it takes from its source, what its
    own suffix starts from, and the length and bytes of the whole."""
    entry = F.struct("place", "mark_a", "mark_b", "total", "size", "ref_a", "ref_b")
    own = stage(stored.groupBy("conv_id").agg(
        F.max("place").alias("turns"), F.max("total").alias("bytes"),
        F.array_sort(F.collect_list(F.when(F.col("place") <= LONGEST_HEAD, entry))).alias("heads")), "conversations")
    sources = own.select(F.col("conv_id").alias("source"), F.col("heads").alias("taken"))
    joined = own.select("*", source.cast("long").alias("source"), head.cast("int").alias("head")).join(
        sources, "source", "left")
    taken = F.when(F.col("taken").isNull() | (F.col("head") == 0), F.array().cast("array<" + own.schema[
        "heads"].dataType.elementType.simpleString() + ">")).otherwise(F.slice("taken", 1, F.greatest("head", F.lit(1))))
    zero = F.struct(*(F.lit(0).cast("long").alias(name) for name in (
        "place", "mark_a", "mark_b", "total", "size", "ref_a", "ref_b")))
    state = lambda heads, at: F.when(at == 0, zero).otherwise(F.coalesce(F.get(heads, at - 1), zero))
    known = joined.withColumn("taken", taken).withColumn("joint", state(F.col("taken"), F.size("taken"))).withColumn(
        "cut", state(F.col("heads"), F.col("head")))
    has_suffix = F.col("turns") > F.col("head")
    return known.select(
        "conv_id", "turns", "head", "joint", "cut", F.concat(F.array(zero), "taken").alias("taken"),
        (F.size("taken") + F.when(has_suffix, F.col("turns") - F.col("head")).otherwise(0)).cast("long").alias("length"),
        (F.col("joint.total") + F.when(has_suffix, F.col("bytes") - F.col("cut.total")).otherwise(0)).alias("bytes"))


def _by_block(rows: DataFrame, last: str) -> DataFrame:
    """Repeat a conversation's row for every BLOCK turns, so that a very long
    one is joined in many tasks."""
    return rows.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor(F.col(last) / BLOCK))))


def _paths(stored: DataFrame, rebuilt: DataFrame, seed: int) -> DataFrame:
    """Every prefix of every rebuilt conversation, the empty one included."""
    heads = rebuilt.select("conv_id", "length", F.explode("taken").alias("x")).select(
        "conv_id", "length", F.col("x.place").alias("depth"), "x.mark_a", "x.mark_b", "x.total", "x.size",
        "x.ref_a", "x.ref_b")
    # A head may be shorter than asked for; the suffix then moves towards the start.
    shifts = [_pack([pow(b, -gap, p) for b, p in zip(bases(seed), PRIMES)]) for gap in range(LONGEST_HEAD + 1)]
    shift = lambda pair: F.array(*(F.lit(s[pair]).cast("long") for s in shifts))[
        (F.col("head") - F.col("joint.place")).cast("int")]
    mark = lambda x, pair: _compose(F.col(f"joint.mark_{x}"), shift(pair), F.col(f"mark_{x}"),
                                    F.col(f"cut.mark_{x}"), pair).alias(f"mark_{x}")
    blocks = _by_block(rebuilt.where(F.col("turns") > F.col("head")), "turns").drop("taken", "turns", "bytes")
    suffixes = (stored.withColumn("block", F.floor(F.col("place") / BLOCK)).join(blocks, ["conv_id", "block"])
                .where(F.col("place") > F.col("head")).select(
                    "conv_id", "length", (F.col("joint.place") + F.col("place") - F.col("head")).alias("depth"),
                    mark("a", 0), mark("b", 1),
                    (F.col("joint.total") + F.col("total") - F.col("cut.total")).alias("total"),
                    "size", "ref_a", "ref_b"))
    return heads.unionByName(suffixes)


def _end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 over the ascending ids of the conversations that end in a node.

    The ids are joined to chunks where they lie; one task then reads a node's
    chunks in order, without holding them.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy() for name in NODE], 1)
            ids = batch.column("conv_id").to_numpy()
            first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1))) if len(ids) else []
            chunks = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(first, np.append(first[1:], len(ids)))]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(keys[first, i] if len(ids) else [], pa.int64()) for i in range(3)),
                 pa.array(ids[first] if len(ids) else [], pa.int64()), pa.array(chunks, pa.string())],
                names=[*NODE, "conv_id", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in rows], kind) for i, kind in enumerate([pa.int64()] * 3 + [pa.string()])],
                names=[*NODE, "ends_sha256"])

        node, state = None, None
        for batch in batches:
            made = []
            for *key, ids in zip(*(batch.column(name).to_pylist() for name in [*NODE, "ids"])):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    made.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield batch_of(made)
        if node is not None:
            yield batch_of([(*node, state.hexdigest())])

    ends = paths.where("depth = length").select(*NODE, "conv_id")
    keys = "depth long, mark_a long, mark_b long, "
    chunks = (ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
              .mapInArrow(join, keys + "conv_id long, ids string"))
    return (chunks.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(digest, keys + "ends_sha256 string"))


def prefix_trie(conversations: DataFrame, source: Column, head: Column) -> DataFrame:
    """The distinct prefixes of all rebuilt conversations, one row each.

    A rebuilt conversation is the first ``head`` (0 to 8) turns of the
    conversation ``source`` and its own turns after its first ``head``; both are
    columns over conv_id. Turns are ordered by ``turn``, null first, equal ones by
    their content's digest; a repeated row is a turn of its own. A null role or
    text is empty, a null conv_id takes no part, other columns are ignored, and an
    empty table gives no node.

    Returns, besides the node's key (depth, mark_a, mark_b): conv_id (smallest
    member), parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (bytes
    of turns in the subtree that members share with a smaller member) and
    ends_sha256.
    """
    turns = stage(stored_turns(conversations), "turns")
    for seed in count():
        stored = prefixes(turns, seed)
        rebuilt = stage(_rebuilt(stored, source, head), "rebuilt")
        paths = stage(_paths(stored, rebuilt, seed), "paths")
        nodes = stage(paths.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("length").alias("deepest"),
            F.min(F.col("total") - F.col("size")).alias("before"),
            *(pick(name).alias(f"{word}_{name}") for name in ("ref_a", "ref_b")
              for word, pick in (("least", F.min), ("most", F.max)))), "nodes")
        if nodes.where("least_ref_a != most_ref_a or least_ref_b != most_ref_b").isEmpty():
            break
    owned = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("first"), F.min("before").alias("shared"),
        F.max(F.col("depth") == F.col("deepest")).cast("long").alias("leaf"))
    # Without a node of its own, a conversation shares its whole path.
    members = rebuilt.select("conv_id", "length", "bytes").join(owned, "conv_id", "left").select(
        "conv_id", F.col("length").alias("last"), F.coalesce("first", F.col("length") + 1).alias("first"),
        F.coalesce("shared", "bytes").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    passing = paths.withColumn("block", F.floor(F.col("depth") / BLOCK)).join(
        _by_block(members, "last"), ["conv_id", "block"])
    below = F.col("depth") + 1
    sums = passing.groupBy(*NODE).agg(
        F.count_if((F.col("first") <= below) & (below <= F.col("last"))).alias("n_children"),
        F.sum("leaf").alias("n_leaves"),
        F.sum(F.when(F.col("first") > F.col("depth"), F.col("shared") - F.col("total") + F.col("size"))
              .otherwise(0)).alias("saved_tokens"))
    # Where a conversation's first own node hangs.
    forks = stage(passing.where("depth = first - 1 and first <= last").select(
        *NODE, F.col("conv_id").alias("child")), "forks")
    parents = attach(forks, nodes.select(*NODE, F.col("conv_id").alias("fork")), NODE).select(
        F.col("child").alias("conv_id"), (F.col("depth") + 1).alias("depth"), "fork")
    return (nodes.join(sums, NODE).join(_end_digests(paths), NODE, "left").join(parents, ["conv_id", "depth"], "left")
            .select(*NODE, "conv_id", F.when(F.col("depth") > 0, F.coalesce("fork", "conv_id")).alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie over conversations that each start with turns of the first one
    of their group of five, as branches of one dialogue do."""
    conversations = spark.read.parquet(table_path(data_dir, "conversations"))
    head = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (LONGEST_HEAD + 1)
    return prefix_trie(conversations, F.col("conv_id") - F.col("conv_id") % 5, head).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
