"""Removing long passages that a corpus repeats, byte for byte.

Windows of the wanted length are compared in groups, so that far fewer rows than
bytes are sorted, and places that prove unique drop out early. Strings are known
by names made from a polynomial over their bytes, which need no ranking and cover
any length at once. What counts as repeated agrees in two names of 64 bits.

The windows of ``LENGTH`` bytes whose least eight-byte string is the same
one form blocks of at most ``BLOCK`` windows; equal windows fall into blocks that
agree in what all their windows share (the core). The steps are:

1. cores: a block with a unique core has no repeated window;
2. blocks: if all blocks of a core are equal, all their windows are repeated;
3. windows: only blocks that differ but share a core, as at the edges of copied
   passages, are opened and their windows ranked one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ludica.llm.saved import saved
from ludica.llm.text_batches import flat_bytes, text_chunks
from ludica.sources.tables import read_table

LENGTH = 400
BLOCK = 128
GRAM = 8
TEXT_BYTES = 1 << 20

# What is known of a block: repeated as a whole, to be opened, or the one of several
# equal blocks whose windows the opened ones are compared with.
REPEATED, OPENED, COMPARED = 0, 1, 2

# What marks and texts are matched by.
_KEY = "struct<id:long,hash:int>"
_FACTOR = 0x9E3779B97F4A7C15


class StringNames:
    """Names of any substrings of a byte buffer, from prefix sums of a polynomial modulo 2 ** 64."""

    _letters = np.random.default_rng(5).integers(1, 1 << 63, (2, 256), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    _powers = _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray, letters: int = 0) -> None:
        """``letters`` picks one of two sets of values for the bytes, and so one of two independent names."""
        kind = type(self)
        if len(kind._powers) <= len(data):
            steps = np.ones(len(data) + 1, np.uint64)
            steps[1:] = _FACTOR
            kind._powers = np.cumprod(steps)
            steps[1:] = pow(_FACTOR, -1, 1 << 64)
            kind._inverses = np.cumprod(steps)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._letters[letters][data] * self._powers[:len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        name = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        name ^= name >> np.uint64(32)
        name *= np.uint64(0xD6E8FEB86659FD93)
        return name ^ (name >> np.uint64(32))


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def text_blocks(data: np.ndarray, bounds: np.ndarray, names: StringNames,
                length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of every block, in order, and the start of its core.

    A block's windows start at most ``BLOCK`` - 1 bytes before its core.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(len(data) - GRAM + 1)
    # The high half orders the short strings, the low half finds the first of the least ones.
    grams = names(at, at + GRAM) & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    least = (_least_in_window(grams, length - GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # Windows that would run over the end of their text.
    over = np.zeros(len(data) + 1, np.int32)
    np.add.at(over, np.maximum(bounds[:-1], bounds[1:] - length + 1), 1)
    np.add.at(over, bounds[1:], -1)
    window = np.flatnonzero(np.cumsum(over)[:len(least)] == 0)
    least = least[window]
    part = (least - window) // BLOCK
    new = np.ones(len(window), bool)
    new[1:] = (np.diff(window) != 1) | (np.diff(least) != 0) | (np.diff(part) != 0)
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:] - 1, [len(window) - 1]]) if len(first) else first
    return window[first], window[last], least[first] - part[first] * BLOCK


def _blocks(documents: DataFrame, length: int) -> DataFrame:
    """(key, at, core, block): every block's place in its document and the names of its strings."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, most_bytes=TEXT_BYTES):
            data, bounds = flat_bytes(chunk.column("text"))
            names = StringNames(data)
            first, last, core = text_blocks(data, bounds, names, length)
            text = np.searchsorted(bounds, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [chunk.column("key").take(pa.array(text)),
                 pa.array((first - bounds[text]) * BLOCK + last - first),
                 pa.array(names(core, core + length - BLOCK + 1).view(np.int64)),
                 pa.array(names(first, last + length).view(np.int64))], names=["key", "at", "core", "block"])
    return documents.select("key", "text").mapInArrow(read, f"key {_KEY}, at long, core long, block long")


def _judged_blocks(blocks: DataFrame) -> DataFrame:
    """(key, marks): per document the blocks that hold or may hold repeated windows."""
    # Saved, so that both sides of the join are dealt anew and Spark can split a core that many texts share.
    ranks = saved(blocks.groupBy("core").agg(F.count("*").alias("n"), F.min("block").alias("low"), F.max("block").alias("high"))
                  .where("n > 1").select("core", (F.col("low") != F.col("high")).alias("differ")), "core-ranks")
    found = saved(blocks.join(ranks, "core"), "repeated-cores")
    several = saved(found.where("differ").groupBy("core", "block")
                    .agg(F.count("*").alias("n"), F.min(F.struct("key", "at")).alias("first")), "differing-blocks")
    whole = (found.where("not differ").select("key", "at")
             .unionByName(found.where("differ").join(several.where("n > 1").select("core", "block"), ["core", "block"])
                          .select("key", "at")).withColumn("kind", F.lit(REPEATED)))
    windows = several.select("first.key", "first.at", F.when(F.col("n") == 1, OPENED).otherwise(COMPARED).alias("kind"))
    return (whole.unionByName(windows).groupBy("key")
            .agg(F.collect_set(F.col("at") * 4 + F.col("kind")).alias("marks")))


def _cut(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> dict:
    """Lengths, spans and digest of a text without the given, possibly overlapping, intervals."""
    depth = np.zeros(len(text) + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    removed = np.cumsum(depth)[:-1] > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]]).astype(np.int8)))
    return {"n_bytes": len(text), "n_removed": int(removed.sum()), "spans": edges.tolist(),
            "kept_sha256": hashlib.sha256(text[~removed].tobytes()).hexdigest()}


_RESULT = "doc_id long, n_bytes long, n_removed long, spans array<long>, kept_sha256 string"
_ARROW = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
          ("spans", pa.list_(pa.int64())), ("kept_sha256", pa.string())]


def find_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, spans, kept_sha256) of every document.

    ``spans`` are the starts and ends, in turn, of the longest runs of bytes that
    lie in a string of ``length`` bytes (at least 2 * BLOCK) found more than once
    in the corpus; ``kept_sha256`` digests the remaining bytes. All copies lose
    the string, none is left over. Matches never cross documents. A null text is
    empty, and repeated rows are copies of each other. An empty table gives no
    rows. Only ``doc_id`` and
    ``text`` are read.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # Ids take little room once compressed; the hash tells apart rows that share one. Repeated rows share their marks.
    texts = texts.withColumn("key", F.struct(F.coalesce("doc_id", F.xxhash64("text")).alias("id"), F.hash("text").alias("hash")))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([*_ARROW, ("key", pa.struct([("id", pa.int64()), ("hash", pa.int32())])), ("text", pa.string()), ("names", pa.list_(pa.int64())),
                            ("others", pa.list_(pa.int64())), ("places", pa.list_(pa.int64())), ("marks", pa.list_(pa.int64()))])
        for chunk in text_chunks(batches, most_bytes=TEXT_BYTES):
            data, bounds = flat_bytes(chunk.column("text"))
            rows = []
            for i, marks in enumerate(chunk.column("marks").to_pylist()):
                text = data[bounds[i]:bounds[i + 1]]
                row = {"doc_id": chunk.column("doc_id")[i].as_py(), "key": chunk.column("key")[i].as_py()}
                marks = np.unique(np.array(marks or [], np.int64))
                kind, first, more = marks % 4, marks // 4 // BLOCK, marks // 4 % BLOCK
                named = np.flatnonzero(kind != REPEATED)
                if len(named):
                    sizes = more[named] + 1
                    place = np.repeat(first[named] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    row["names"], row["others"] = (
                        StringNames(text, letters)(place, place + length).view(np.int64) for letters in (0, 1))
                    # Windows of whole repeated blocks are there to compare with only.
                    row["places"] = np.where(np.repeat(kind[named] == OPENED, sizes), place, -1)
                if (kind == OPENED).any():
                    row |= {"text": chunk.column("text")[i].as_py(), "marks": marks[kind == REPEATED]}
                else:
                    whole = kind == REPEATED
                    row |= _cut(text, first[whole], first[whole] + more[whole] + length)
                rows.append(row)
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    def finish(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, most_bytes=TEXT_BYTES):
            data, bounds = flat_bytes(chunk.column("text"))
            rows = []
            for i, row in enumerate(chunk.select(["doc_id", "marks", "found"]).to_pylist()):
                marks, found = (np.array(row[name] or [], np.int64) // scale for name, scale in (("marks", 4), ("found", 1)))
                first = np.concatenate([marks // BLOCK, found])
                last = np.concatenate([marks // BLOCK + marks % BLOCK, found])
                rows.append({"doc_id": row["doc_id"]} | _cut(data[bounds[i]:bounds[i + 1]], first, last + length))
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(_ARROW))
    marked = texts.join(_judged_blocks(_blocks(texts, length)), "key", "left").select("doc_id", "key", "text", "marks")
    judged = saved(marked.mapInArrow(judge, _RESULT + f", key {_KEY}, text string, names array<long>, "
                                                      "others array<long>, places array<long>, marks array<long>"), "judged-texts")
    windows = judged.select("key", F.explode(F.arrays_zip("names", "others", "places")).alias("window"))
    windows = windows.select("key", "window.names", "window.others", "window.places")
    again = windows.groupBy("names", "others").count().where("count > 1").select("names", "others")
    found = (windows.where("places >= 0").join(again, ["names", "others"]).groupBy("key")
             .agg(F.collect_set("places").alias("found")))
    waiting = (judged.where("text is not null").join(found, "key", "left")
               .select("doc_id", "text", "marks", "found").mapInArrow(finish, _RESULT))
    return judged.where("text is null").select(waiting.columns).unionByName(waiting)


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """What every document loses when strings of 400 bytes that occur elsewhere are removed."""
    return (find_repeats(read_table(spark, folder, "documents"))
            .select("doc_id", "n_bytes", "n_removed", (F.size("spans") / 2).cast("long").alias("n_spans"),
                    "kept_sha256", "spans"))
