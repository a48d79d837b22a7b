"""Packing documents into training sequences by vector best fit."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from ludica.llm.saved import saved
from ludica.llm.text_batches import text_chunks
from ludica.llm.tokens import word_encoder
from ludica.sources.tables import read_table

END_ID = 0
TEXT_BYTES = 4 << 20
# Pieces packed by one task; only a task's last sequences stay partly empty.
TASK_PIECES = 400_000
# Shares of tokens, documents and attention cost in the norm of what a sequence has left.
WEIGHTS = (1.0, 0.01, 0.01)

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(documents: DataFrame, tokenizer_path: str, most_tokens: int = 2048,
                 end_id: int = END_ID) -> DataFrame:
    """Every document's ids and an end id, cut only where they exceed ``most_tokens``."""
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for chunk in text_chunks(batches, most_bytes=TEXT_BYTES):
            ids, bounds = encoder.encode(chunk.column("text"), end_id)
            sizes = np.diff(bounds)
            pieces = -(-sizes // most_tokens)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * most_tokens
            length = np.minimum(sizes[row] - start, most_tokens)
            data, first = memoryview(ids.astype("<u4").tobytes()), bounds[row] + start
            checks = [zlib.crc32(data[4 * a:4 * (a + n)]) for a, n in zip(first.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start),
                 pa.array(length), pa.array(checks, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, most_tokens: int, most_documents: int, most_cost: int,
             weights: tuple[float, float, float] = WEIGHTS) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each length, longest first.

    A piece takes one token capacity per token, one document and its squared
    length of attention cost. It goes to the open bin with room in all three
    whose weighted remainder has the smallest norm. Bins with equal remainders
    are interchangeable, so pieces of one length are placed in many at once. A
    piece too costly for an empty bin gets one of its own.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    capacity = np.array([most_tokens, most_documents, most_cost], np.float64)
    scale = np.sqrt(np.array(weights)) / capacity
    open_bins: dict[tuple[int, int, int], list[int]] = defaultdict(list)
    used, made = 0, 0
    sizes, counts = np.unique(-lengths, return_counts=True)
    for length, waiting in zip((-sizes).tolist(), counts.tolist()):
        need = np.array([length, 1, length * length])
        while waiting:
            left = np.array(list(open_bins), np.int64).reshape(-1, 3) - need
            fits = np.flatnonzero((left >= 0).all(axis=1))
            if len(fits):
                best = fits[np.argmin((np.square(left[fits] * scale)).sum(axis=1))]
                state = tuple((left[best] + need).tolist())
                chosen = open_bins[state][-waiting:]
                del open_bins[state][-waiting:]
                if not open_bins[state]:
                    del open_bins[state]
            else:
                state = (most_tokens, most_documents, most_cost)
                # As many new bins as these pieces fill, each getting one piece now.
                each = max(1, min(most_tokens // length, most_documents, most_cost // (length * length)))
                chosen = list(range(made, made + -(-waiting // each)))
                made += len(chosen)
            place = order[used:used + len(chosen)]
            bins[place], offsets[place] = chosen, most_tokens - state[0]
            used, waiting = used + len(chosen), waiting - len(chosen)
            after = (state[0] - length, state[1] - 1, state[2] - length * length)
            if min(after) > 0:
                open_bins[after] += chosen
    return bins, offsets


def pack(pieces: DataFrame, most_tokens: int = 2048, most_documents: int = 2048,
         most_cost: int | None = None) -> DataFrame:
    """Pieces with ``sequence_id`` and ``offset``; each sequence keeps to all three capacities.

    Pieces are dealt to tasks by a hash of their key, and each task packs its own
    share, so that no sequence needs pieces of two tasks. ``most_cost`` bounds the
    summed squares of the lengths (by default it never binds).
    """
    def place(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(frames)
        if parts:
            frame = pd.concat(parts, ignore_index=True)
            # A fixed order, so that a repeated task returns the same sequences.
            frame = frame.sort_values(["length", "doc_id", "piece", "ids_crc32"], ignore_index=True)
            bins, offsets = best_fit(frame["length"].to_numpy(), most_tokens, most_documents,
                                     most_cost or most_tokens * most_tokens)
            yield frame.assign(sequence_id=(TaskContext.get().partitionId() << 32) + bins, offset=offsets)
    tasks = pieces.count() // TASK_PIECES + 1
    return (pieces.repartition(tasks, "doc_id", "piece")
            .mapInPandas(place, PIECE_SCHEMA + ", sequence_id long, offset long"))


def pack_documents(documents: DataFrame, tokenizer_path: str | None = None, **capacities) -> DataFrame:
    """Tokenize and pack whole documents; see ``token_pieces`` and ``pack``.

    A null or empty text is a piece of one end id, repeated rows are packed as
    often as they occur, and an empty table gives no sequences. Only ``doc_id``
    and ``text`` are read.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens = capacities.get("most_tokens", 2048)
    return pack(saved(token_pieces(documents, tokenizer_path, tokens), "token-pieces"), **capacities)


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
