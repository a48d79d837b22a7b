"""Exact top-k inner products over an impact-ordered index.

Components are whole numbers, the impacts. An index block holds the postings
(row, impact) of its vectors by falling size of the impact: a segment for each
power of two, in it a run for each dimension. Zeros have no posting. A search
adds up segment after segment, in scores of all its queries. A query stops once
the postings it has not read provably cannot change who may be among its best;
those few possible members are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ludica.llm.saved import saved
from ludica.sources.tables import read_table

BLOCK_ROWS = 8192
# Queries that are added up together; with the rows of a block they bound a task's memory.
QUERIES_AT_ONCE = 512
# Possible members per wanted result that are cheaper to score than another segment.
FEW_MEMBERS = 8
TRIED_QUERIES = 8
NO_ID = np.iinfo(np.int64).max

_BLOCK = "block long, width int, kind string, ids binary, runs binary, rows binary, impacts binary"


class Postings(NamedTuple):
    """The postings of a block of ``size`` vectors, in the order in which a search reads them."""

    size: int
    width: int
    runs: np.ndarray  # (level, dimension, postings); the impacts of a level lie below 2 ** level
    rows: np.ndarray
    impacts: np.ndarray

    def vectors(self) -> np.ndarray:
        dense = np.zeros((self.size, self.width))
        dense[self.rows, np.repeat(self.runs[:, 1], self.runs[:, 2])] = self.impacts
        return dense


def postings_of(vectors: np.ndarray) -> Postings:
    """Postings of the rows of a matrix of whole numbers, the greatest impacts first."""
    row, dimension = np.nonzero(vectors)
    impact = vectors[row, dimension]
    level = np.frexp(impact)[1].astype(np.int64)
    order = np.lexsort((row, dimension, -level))
    row, dimension, impact, level = row[order], dimension[order], impact[order], level[order]
    starts = np.flatnonzero((np.diff(level, prepend=-1 << 40) != 0) | (np.diff(dimension, prepend=-1) != 0))
    runs = np.stack([level[starts], dimension[starts], np.diff(starts, append=len(row))], axis=1).astype(np.int64)
    largest = np.abs(impact).max(initial=0)
    # Doubles hold every product of a double and a power of two, so no impact is rounded.
    kind = np.int16 if largest < 1 << 15 else np.int32 if largest < 1 << 31 else np.float64
    return Postings(*vectors.shape, runs, row.astype(np.uint16), impact.astype(kind))


def build_index(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """Blocks of postings of floor(scale * component) for all usable vectors; ``scale`` is a power of two.

    Vectors that are null or hold a null, infinite or undefined component are
    left out, all others are indexed whole. Shorter vectors count as padded with
    zeros. Without vectors the index is empty.
    """
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, schema=pa.schema(
            [("vec_id", pa.int64()), ("components", pa.list_(pa.float64()))]))
        task = TaskContext.get().partitionId() << 32
        for at in range(0, table.num_rows, BLOCK_ROWS):
            part = table.slice(at, BLOCK_ROWS).combine_chunks()
            components = part["components"].combine_chunks()
            sizes = np.asarray(components.value_lengths(), np.int64)
            dense = np.zeros((len(sizes), max(1, int(sizes.max()))))
            dense[np.arange(dense.shape[1]) < sizes[:, None]] = np.floor(components.flatten().to_numpy() * scale)
            block = postings_of(dense)
            ids = part["vec_id"].fill_null(NO_ID).to_numpy()
            yield pa.RecordBatch.from_pylist([{
                "block": task + at, "width": block.width, "kind": block.impacts.dtype.str, "ids": ids.tobytes(),
                "runs": block.runs.tobytes(), "rows": block.rows.tobytes(), "impacts": block.impacts.tobytes()}],
                schema=pa.schema([("block", pa.int64()), ("width", pa.int32()), ("kind", pa.string()), ("ids", pa.binary()),
                                  ("runs", pa.binary()), ("rows", pa.binary()), ("impacts", pa.binary())]))
    usable = vectors.where(F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))))
    usable = saved(usable.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("components")),
                   "components")
    blocks = saved(usable.repartition(usable.count() // (4 * BLOCK_ROWS) + 1).mapInArrow(pack, _BLOCK), "index-blocks")
    # Only the blocks' keys are numbered together, one for thousands of vectors.
    numbers = blocks.select(F.col("block").alias("key"),
                            (F.row_number().over(Window.orderBy("block")).cast("long") - 1).alias("number"))
    return saved(blocks.join(numbers, F.col("block") == F.col("key"))
                 .select(F.col("number").alias("block"), *blocks.columns[1:]), "index")


def _read_block(row: dict) -> tuple[np.ndarray, Postings]:
    """(ids, postings) of a row of the index."""
    ids = np.frombuffer(row["ids"], np.int64)
    return ids, Postings(len(ids), row["width"], np.frombuffer(row["runs"], np.int64).reshape(-1, 3),
                         np.frombuffer(row["rows"], np.uint16), np.frombuffer(row["impacts"], row["kind"]))


def _exact_scores(left: np.ndarray, right: np.ndarray, fits: bool) -> np.ndarray:
    """Inner products of two lists of vectors, row by row; those beyond 64 bits become the nearest 64-bit number."""
    if fits:
        return np.einsum("ij,ij->i", left, right).astype(np.int64)
    limits = np.iinfo(np.int64)
    return np.array([min(max(sum(int(a) * int(b) for a, b in zip(x, y)), limits.min), limits.max)
                     for x, y in zip(left, right)], np.int64)


def best_in_block(queries: np.ndarray, block: Postings, own: np.ndarray, ids: np.ndarray,
                  most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """(query row, block row, score) of each query's ``most`` best rows, ties to lower ids, and the postings read.

    ``own`` is each query's own row in the block, or -1; it takes no part. A
    posting counts once for every query that reads it.
    """
    wanted = min(most, block.size - bool((own >= 0).any()))
    if wanted <= 0 or not len(queries):
        return (np.zeros(0, np.int64),) * 3 + (0,)
    width = max(queries.shape[1], block.width)
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    vectors = np.pad(block.vectors(), ((0, 0), (0, width - block.width)))
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * width
    # Sums of whole numbers below these limits are exact in floating point; others are off by a tiny share.
    kind, fits = np.float32 if largest < 1 << 24 else np.float64, largest < 1 << 53
    strength = np.linalg.norm(queries, axis=1)
    rounding = 0 if fits else np.linalg.norm(vectors, axis=1) * width * 1e-15

    ends = np.cumsum(block.runs[:, 2])
    # Each segment's runs, and what is left of every row after it: at most the product of both lengths.
    cuts = [0, *(np.flatnonzero(np.diff(block.runs[:, 0])) + 1), len(block.runs)]
    left = [np.zeros(block.size)]
    for first in cuts[-2:0:-1]:
        unread = slice(ends[first - 1], None)
        left.append(np.bincount(block.rows[unread], block.impacts[unread].astype(float) ** 2, block.size))
    segments = list(zip(cuts, cuts[1:], [np.sqrt(rest) * 1.0001 for rest in reversed(left)]))

    waiting = np.arange(len(queries))
    asked, score = np.ascontiguousarray(queries.T, kind), np.zeros((block.size, len(queries)), kind)

    def members(some: slice, rest: np.ndarray) -> np.ndarray:
        """Rows that may still be among the best of some waiting queries."""
        slack = ((rest + rounding)[:, None] * strength[waiting[some]] + 2 * (rest > 0)[:, None]).astype(kind)
        least, mine = score[:, some] - slack, own[waiting[some]]
        at = np.flatnonzero(mine >= 0)
        least[mine[at], at] = -np.inf
        proven = np.partition(least, block.size - wanted, axis=0)[block.size - wanted]
        possible = score[:, some] + slack >= proven
        possible[mine[at], at] = False
        return possible

    found, postings_read = [], 0
    for first, last, rest in segments:
        for run in range(first, last):
            _, dimension, count = block.runs[run]
            part = slice(ends[run] - count, ends[run])
            # A row has one posting in a run, so no addition is lost.
            score[block.rows[part]] += block.impacts[part, None].astype(kind) * asked[dimension]
            postings_read += int(count) * len(waiting)
        at_end = last == len(block.runs)
        # A few queries tell whether proofs for all are worth their time.
        if not at_end and (members(slice(TRIED_QUERIES), rest).sum(axis=0) > FEW_MEMBERS * wanted).all():
            continue
        possible = members(slice(None), rest)
        done = (possible.sum(axis=0) <= FEW_MEMBERS * wanted) | at_end
        place, row = np.nonzero(possible[:, done].T)
        query = waiting[done][place]
        if at_end and fits:
            exact = score[:, done][row, place].astype(np.int64)
        else:
            exact = _exact_scores(queries[query], vectors[row], fits)
        found.append((query, row, exact))
        waiting, asked, score = waiting[~done], asked[:, ~done], score[:, ~done]
        if not len(waiting):
            break
    query, row, exact = (np.concatenate(parts) for parts in zip(*found))
    # The complement falls where the score rises, at both ends of the 64-bit numbers too.
    order = np.lexsort((row, ids[row], ~exact, query))
    query, row, exact = query[order], row[order], exact[order]
    best = np.arange(len(query)) - np.searchsorted(query, query) < most
    return query[best], row[best], exact[best], postings_read


def search(index: DataFrame, most: int = 20, every: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the best other rows for each id divisible by ``every``.

    Every block of queries meets every index block once; each meeting returns at
    most ``most`` rows a query. Equal scores go to the lower id, a missing id
    last. Rows that share an id are rows of their own. Fewer rows than ``most``
    are all returned, and an empty index gives no rows. A score beyond 64 bits
    counts as the nearest 64-bit number.
    """
    asked_fields = [("from_block", pa.int64()), ("rows_asked", pa.binary()), ("query_ids", pa.binary()), ("queries", pa.binary())]

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids, block = _read_block(row)
                asked = np.flatnonzero((ids % every == 0) & (ids != NO_ID))
                vectors = block.vectors() if len(asked) else None
                for first in range(0, len(asked), QUERIES_AT_ONCE):
                    some = asked[first:first + QUERIES_AT_ONCE]
                    yield pa.RecordBatch.from_pylist([{
                        "from_block": row["block"], "rows_asked": some.astype(np.int64).tobytes(),
                        "query_ids": ids[some].tobytes(), "queries": vectors[some].tobytes()}], schema=pa.schema(asked_fields))

    def meet(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                pair = batch.slice(at, 1).to_pylist()[0]
                ids, block = _read_block(pair)
                rows = np.frombuffer(pair["rows_asked"], np.int64)
                queries = np.frombuffer(pair["queries"]).reshape(len(rows), -1)
                own = rows if pair["from_block"] == pair["block"] else np.full(len(rows), -1)
                query, row, score, _ = best_in_block(queries, block, own, ids, most)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(query), pair["from_block"])), pa.array(rows[query]),
                     pa.array(np.frombuffer(pair["query_ids"], np.int64)[query]), pa.array(ids[row]), pa.array(score)],
                    names=["from_block", "row", "query_id", "vec_id", "score"])
    blocks = index.count()
    queries = (index.mapInArrow(ask, "from_block long, rows_asked binary, query_ids binary, queries binary")
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1)).cast("array<long>"))))
    found = queries.join(index, "block").mapInArrow(
        meet, "from_block long, row long, query_id long, vec_id long, score long")
    best_first = Window.partitionBy("from_block", "row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most)
            .select("query_id", "rank", F.nullif("vec_id", F.lit(int(NO_ID))).alias("vec_id"), "score"))


def nearest_vectors_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best inner products for every twentieth embedding among all others."""
    return search(build_index(read_table(spark, folder, "embeddings")))
