"""Token ids of a corpus in entropy-coded files, in the order of the documents' ids."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ludica.llm import range_coding
from ludica.llm.saved import new_table_path
from ludica.llm.text_batches import text_chunks
from ludica.llm.tokens import word_encoder
from ludica.sources.tables import read_table

END_ID = 1
# Ids that share one frequency table, rounded up to whole documents.
SEGMENT_IDS = 1 << 22
TEXT_BYTES = 4 << 20

FILE_SCHEMA = "segment long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, coded binary"
DOCUMENT_SCHEMA = "segment long, doc_id long, place long, n_tokens long, ids_crc32 long"


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Encode every text and write the ids by ascending ``doc_id``, null first.

    A row of the files is a segment: some neighbouring documents, their ids
    coded with one frequency table. Segments are numbered in order. A null or
    empty text has only the end id; rows with equal ids stand side by side in
    the order of their texts. Only ``doc_id`` and ``text`` are read.
    """
    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        number = TaskContext.get().partitionId() << 32
        schema = pa.schema([("segment", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                            ("doc_tokens", pa.list_(pa.int64())), ("coded", pa.binary())])
        runs: list[np.ndarray] = []
        names: list[int | None] = []
        sizes: list[int] = []

        def segment() -> pa.RecordBatch:
            nonlocal number
            ids = np.concatenate(runs)
            row = [[number], [len(ids)], [names[:]], [sizes[:]], [range_coding.encode(ids)]]
            number += 1
            for held in (runs, names, sizes):
                held.clear()
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, schema.types)], schema=schema)
        for chunk in text_chunks(batches, most_bytes=TEXT_BYTES):
            ids, bounds = encoder.encode(chunk.column("text"), end_id)
            runs.append(ids)
            names += chunk.column("doc_id").to_pylist()
            sizes += np.diff(bounds).tolist()
            if sum(map(len, runs)) >= SEGMENT_IDS:
                yield segment()
        if runs:
            yield segment()
    (documents.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(code, FILE_SCHEMA).write.option("compression", "none").parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: per document its id, place among all ids, length and checksum."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = memoryview(range_coding.decode(row["coded"]).astype("<u4").tobytes())
                sizes = np.array(row["doc_tokens"], np.int64)
                starts = np.cumsum(sizes) - sizes
                checks = [zlib.crc32(data[4 * a:4 * (a + n)]) for a, n in zip(starts.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), row["segment"])), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(starts), pa.array(sizes), pa.array(checks, pa.int64())],
                    names=["segment", "doc_id", "place", "n_tokens", "ids_crc32"])
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("segment", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
    return (files.mapInArrow(read, DOCUMENT_SCHEMA).join(starts, "segment")
            .select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32"))


def token_file_report(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents' token ids, read the files back and list each document's place and checksum."""
    path = new_table_path(spark, "token-files")
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path)
    return read_token_files(spark, path)
