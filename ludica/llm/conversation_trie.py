"""The trie of conversation beginnings, with what a cache of shared beginnings saves.

Conversations are sorted as sequences of turns and dealt to shards by ranges. A
beginning whose conversations all lie in one shard is finished there, in one
pass over the sorted rows. The others begin the first sequence of some shard, so
the trie of these splitters is their skeleton: it goes to all tasks, which hand
in partial figures for its nodes, and these are added up afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ludica.llm.saved import saved

# Sorted sequences that one shard holds at once, and the sample that splitters are chosen from, in bytes.
SHARD_BYTES = 8 << 20
SAMPLE_BYTES = 8 << 20
# A turn in a sequence: 16 bytes of its digest, then its words as a number of 8 bytes.
TURN_BYTES = 24
WORD = r"[^\x20\x09-\x0D]+"

NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_SCHEMA = ", ".join(f"{c} long" for c in NODE_COLUMNS) + ", ends_sha256 string"
# ``skeleton`` and ``parent_skeleton`` number nodes of the splitters' trie; ``ends`` lists ids for these.
FOUND_SCHEMA = "shard int, skeleton int, parent_skeleton int, " + ", ".join(f"{c} long" for c in NODE_COLUMNS) + ", ends string"

FOUND_TYPES = pa.schema([("shard", pa.int32()), ("skeleton", pa.int32()), ("parent_skeleton", pa.int32()),
                         *[(c, pa.int64()) for c in NODE_COLUMNS], ("ends", pa.string())])
# Complete rows that a task hands on at once.
BATCH_ROWS = 10_000


def turn_sequence(turns: Column | str) -> Column:
    """All turns of a conversation as one binary value, ordered and begun like the list of turns."""
    def turn(t: Column) -> Column:
        role, text = F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))
        digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
        return F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.regexp_count(text, F.lit(WORD)).cast("long")), 16, "0"))
    return F.coalesce(F.unhex(F.array_join(F.transform(turns, turn), "")), F.lit(b""))


def _shared(a: bytes, b: bytes) -> int:
    """Turns that two sequences begin with in common."""
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * TURN_BYTES:middle * TURN_BYTES] == b[low * TURN_BYTES:middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


def _words(sequence: bytes, depth: int) -> int:
    """Words of the turn at a depth."""
    return int.from_bytes(sequence[depth * TURN_BYTES - 8:depth * TURN_BYTES], "big") if depth else 0


@dataclass
class Skeleton:
    """The trie of the splitters; nodes are numbered so that parents come first, the root being 0."""

    splitters: list[tuple[bytes, int]]
    nodes: list[list[int]] = field(default_factory=list)
    parents: list[int] = field(default_factory=lambda: [-1])
    depths: list[int] = field(default_factory=lambda: [0])
    words: list[int] = field(default_factory=lambda: [0])

    def __post_init__(self) -> None:
        before, path = b"", [0]
        for sequence, _ in self.splitters:
            path = path[:_shared(before, sequence) + 1]
            for depth in range(len(path), len(sequence) // TURN_BYTES + 1):
                self.parents.append(path[-1])
                self.depths.append(depth)
                self.words.append(_words(sequence, depth))
                path.append(len(self.parents) - 1)
            self.nodes.append(path)
            before = sequence

    def shard(self, sequence: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (sequence, conv_id))

    def along(self, shard: int, sequence: bytes) -> list[int]:
        """Skeleton nodes that a sequence of the shard passes; only the shard's own bounds can share them."""
        best = [0]
        for i in (shard - 1, shard):
            if 0 <= i < len(self.splitters):
                best = max(best, self.nodes[i][:_shared(self.splitters[i][0], sequence) + 1], key=len)
        return best


class _Shard:
    """The trie of one shard's sorted sequences."""

    def __init__(self, number: int, skeleton: Skeleton) -> None:
        self.number, self.skeleton, self.sequence = number, skeleton, b""
        # Rows that wait for their parent's name, and complete ones.
        self.rows: list[list] = []
        self.done: list[list] = []
        # Open nodes from the root down: skeleton number, smallest id, members, children, leaves, saved words, ids that end here, rows of children.
        self.open: list[list] = [self._node(0)]

    @staticmethod
    def _node(skeleton: int | None) -> list:
        return [skeleton, None, 0, 0, 0, 0, [], []]

    def add(self, sequence: bytes, conv_id: int) -> None:
        if sequence != self.sequence:
            self._close(_shared(self.sequence, sequence) + 1)
            if self.open[-1][0] is not None:
                self._settle()
            self.sequence, known = sequence, self.skeleton.along(self.number, sequence)
            for depth in range(len(self.open), len(sequence) // TURN_BYTES + 1):
                self.open.append(self._node(known[depth] if depth < len(known) else None))
        node = self.open[-1]
        node[1] = conv_id if node[1] is None else min(node[1], conv_id)
        node[2] += 1
        node[6].append(conv_id)

    def _settle(self) -> None:
        self.done += self.rows
        self.rows = []

    def _close(self, kept: int) -> None:
        while len(self.open) > kept:
            skeleton, least, members, children, leaves, words, ends, rows = self.open.pop()
            depth = len(self.open)
            above = self.open[-1] if depth else None
            ids = ",".join(map(str, ends))
            if skeleton is None:
                leaves += not children
                words += (members - 1) * _words(self.sequence, depth)
                ids = hashlib.sha256(ids.encode()).hexdigest()
                above[3] += 1
                above[7].append(len(self.rows))
                for row in rows:
                    self.rows[row][5] = least
            # A skeleton node's name is known only when all shards are done.
            parent = above[0] if above and skeleton is None else None
            self.rows.append([self.number, skeleton, parent, least, depth, None, members, children, leaves, words, ids])
            if above:
                above[1] = least if above[1] is None else min(above[1], least)
                above[2] += members
                above[4] += leaves
                above[5] += words

    def finish(self) -> None:
        self._close(0)
        self._settle()

    def take(self) -> pa.RecordBatch:
        """The complete rows so far."""
        rows, self.done = self.done, []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), FOUND_TYPES.types)], schema=FOUND_TYPES)


def _splitters(sequences: DataFrame) -> list[tuple[bytes, int]]:
    """First rows of all shards but one, from a sample that doesn't grow with the table."""
    spark = sequences.sparkSession
    total = sequences.agg(F.sum(F.octet_length("sequence") + 8)).first()[0] or 0
    share = int(min(1.0, SAMPLE_BYTES / max(total, 1)) * (1 << 30))
    sample = sorted((bytes(row[0]), row[1]) for row in
                    sequences.where(F.pmod(F.xxhash64("conv_id"), F.lit(1 << 30)) < share).select("sequence", "conv_id").collect())
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARD_BYTES))
    step = max(sum(len(s) + 8 for s, _ in sample) / shards, 1)
    chosen, seen = [], 0
    for sequence, conv_id in sample:
        if seen >= step * (len(chosen) + 1):
            chosen.append((sequence, conv_id))
        seen += len(sequence) + 8
    return chosen


def _found_nodes(sequences: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Finished nodes and partial skeleton nodes of every shard."""
    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards = [skeleton.shard(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("sequence", "conv_id")))]
            yield pa.RecordBatch.from_arrays([pa.array(shards, pa.int32()), *batch.columns],
                                             names=["shard", *batch.schema.names])

    def climb(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for number, sequence, conv_id in zip(*(batch.column(c).to_pylist() for c in ("shard", "sequence", "conv_id"))):
                if shard is None or shard.number != number:
                    if shard:
                        shard.finish()
                        yield shard.take()
                    shard = _Shard(number, skeleton)
                shard.add(sequence, conv_id)
                if len(shard.done) >= BATCH_ROWS:
                    yield shard.take()
        if shard:
            shard.finish()
            yield shard.take()

    return (sequences.select("sequence", "conv_id").mapInArrow(deal, "shard int, sequence binary, conv_id long")
            .repartitionById(len(skeleton.splitters) + 1, F.col("shard")).sortWithinPartitions("shard", "sequence", "conv_id")
            .mapInArrow(climb, FOUND_SCHEMA))


def _end_digests(parts: DataFrame) -> DataFrame:
    """(skeleton, ends_sha256): the digest of each node's list of ids, streamed from the shards' parts in order."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            for number, ids in zip(batch.column("skeleton").to_pylist(), batch.column("ends").to_pylist()):
                if number != node:
                    if state:
                        yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.int32()), "ends_sha256": [state.hexdigest()]})
                    node, state = number, hashlib.sha256()
                    state.update(ids.encode())
                else:
                    state.update(b"," + ids.encode())
        if state:
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.int32()), "ends_sha256": [state.hexdigest()]})
    return (parts.where("ends != ''").select("skeleton", "shard", "ends").repartition("skeleton")
            .sortWithinPartitions("skeleton", "shard").mapInArrow(digest, "node int, ends_sha256 string"))


def _whole_skeleton(parts: DataFrame, skeleton: Skeleton) -> list[tuple]:
    """(number, the node's figures) of every skeleton node, from the sums of its parts."""
    sums = {row["skeleton"]: row for row in parts.groupBy("skeleton").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in NODE_COLUMNS[3:]]).collect()}
    size = len(skeleton.parents)
    children, leaves, words = ([sums[i][c] for i in range(size)] for c in ("n_children", "n_leaves", "saved_tokens"))
    for i in range(1, size):
        children[skeleton.parents[i]] += 1
    # The parts hold what lies below the skeleton; its own nodes are added from the deepest up.
    own_leaves, own_words = [0] * size, [0] * size
    for i in reversed(range(size)):
        own_leaves[i] += not children[i]
        own_words[i] += (sums[i]["n_convs"] - 1) * skeleton.words[i]
        if i:
            own_leaves[skeleton.parents[i]] += own_leaves[i]
            own_words[skeleton.parents[i]] += own_words[i]
    return [(i, sums[i]["conv_id"], skeleton.depths[i], sums[skeleton.parents[i]]["conv_id"] if i else None,
             sums[i]["n_convs"], children[i], leaves[i] + own_leaves[i], words[i] + own_words[i]) for i in range(size)]


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row for every distinct beginning of the conversations, the empty one included.

    ``conversations`` has a row each: ``conv_id`` and ``turns``, a list of role
    and text in order. Null roles, texts, turns and lists count as empty. A node
    is named by its smallest member and its depth in turns. ``saved_tokens`` are
    the words, over a node and all below it, that need not be processed again
    when every beginning is processed once; ``ends_sha256`` is the digest of
    the ids of those that end at the node.

    A repeated row counts once. Rows without an id are left out, as nodes are
    named by ids. An empty table has no nodes. Only the two columns are read.
    The list of ids that end at one node is hashed in order, so it streams
    through one task, in a few rows a shard.
    """
    sequences = saved(conversations.where("conv_id IS NOT NULL")
                      .select("conv_id", turn_sequence("turns").alias("sequence")).distinct(), "conversations")
    if sequences.isEmpty():
        return sequences.sparkSession.createDataFrame([], NODE_SCHEMA)
    skeleton = Skeleton(_splitters(sequences))
    found = saved(_found_nodes(sequences, skeleton), "trie-nodes")
    parts = found.where("skeleton IS NOT NULL")
    # No larger than the splitters, which are a bounded sample.
    whole = sequences.sparkSession.createDataFrame(
        _whole_skeleton(parts, skeleton), "node int, " + ", ".join(f"{c} long" for c in NODE_COLUMNS))
    none = hashlib.sha256().hexdigest()
    upper = (whole.join(_end_digests(parts), "node", "left")
             .select(*NODE_COLUMNS, F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256")))
    above = F.broadcast(whole.select(F.col("node").alias("parent_skeleton"), F.col("conv_id").alias("above")))
    lower = found.where("skeleton IS NULL").join(above, "parent_skeleton", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return lower.select(*NODE_COLUMNS, F.col("ends").alias("ends_sha256")).unionByName(upper)
