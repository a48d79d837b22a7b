"""Near copies by SimHash: fingerprints of word shingles, linked where few bits differ.

Links are found by multi-index hashing. Fingerprints are cut into segments; two
that differ in few bits differ in at most ``bits // segments`` bits of some
segment, so each one is looked up under every value in that small Hamming ball
and the complete distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from ludica.llm.saved import saved
from ludica.llm.text_batches import flat_bytes, is_space, run_bounds, text_chunks
from ludica.sources.tables import read_table

SEED = 42
SEGMENTS = 3


def fingerprints_of(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """64-bit SimHash of each text's shingles; 0 for a text without words."""
    data, bounds = flat_bytes(texts)
    inside = ~is_space(data)
    starts, ends = run_bounds(inside, bounds)
    kept = inside.copy()
    after = ends[ends < len(data)]
    kept[after[~inside[after]]] = True
    # Lower-cased words with one space between those of a text.
    line = data + np.uint8(32) * ((data >= 65) & (data <= 90))
    line = np.where(inside, line, np.uint8(32))[kept].tobytes()
    moved = np.cumsum(kept)
    starts, ends = moved[starts] - 1, moved[ends - 1]
    first_word = np.searchsorted(run_bounds(inside, bounds)[0], bounds)
    words = np.diff(first_word)
    shingles = np.where(words >= shingle_words, words - shingle_words + 1, np.minimum(words, 1))
    total = int(shingles.sum())
    place = np.arange(total) - np.repeat(np.cumsum(shingles) - shingles, shingles) + np.repeat(first_word[:-1], shingles)
    last = place + np.repeat(np.minimum(words, shingle_words), shingles) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], SEED) for a, b in zip(starts[place].tolist(), ends[last].tolist())),
                         np.uint64, total)
    out = np.zeros(len(words), np.uint64)
    filled = np.flatnonzero(shingles)
    if total:
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones = np.add.reduceat(bits, (np.cumsum(shingles) - shingles)[filled], axis=0, dtype=np.int64)
        packed = np.packbits(2 * ones > shingles[filled, None], axis=1, bitorder="little")
        out[filled] = np.ascontiguousarray(packed).view("<u8").ravel()
    return out


def fingerprints(documents: DataFrame, shingle_words: int, *others: str) -> DataFrame:
    """(doc_id, ``others``, fingerprint): the SimHash of every whole text as a signed long."""
    columns = documents.select(F.col("doc_id").cast("long"), *others, "text")
    kept = [f"{name} {kind}" for name, kind in columns.dtypes if name != "text"]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            found = fingerprints_of(chunk.column("text"), shingle_words).view(np.int64)
            yield chunk.select(["doc_id", *others]).append_column("fingerprint", pa.array(found))
    return columns.mapInArrow(read, ", ".join([*kept, "fingerprint long"]))


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked places one label, the lowest among them; labels stay roots of themselves."""
    while True:
        low, high = np.minimum(labels[left], labels[right]), np.maximum(labels[left], labels[right])
        apart = low != high
        if not apart.any():
            return
        left, right = left[apart], right[apart]
        np.minimum.at(labels, high[apart], low[apart])
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _bucket_links(keys: np.ndarray, prints: np.ndarray, probes: np.ndarray, most_bits: int) -> tuple:
    """Links among rows of equal key: (fingerprint, lowest linked fingerprint), one per fingerprint at most.

    Only rows that are not both probes need comparing. Neighbours at growing
    distance in the sorted rows are compared, so memory stays in proportion to
    the rows, and a fingerprint's links to one group are reported once.
    """
    order = np.lexsort((probes, keys))
    keys, prints, probes = keys[order], prints[order], probes[order]
    distinct, node = np.unique(prints, return_inverse=True)
    labels = np.arange(len(distinct))
    rows, step = np.arange(len(keys)), 1
    while True:
        rows = rows[rows + step < len(keys)]
        # The first row of a pair is a stored one: probes stand last in their bucket.
        rows = rows[(keys[rows] == keys[rows + step]) & ~probes[rows]]
        if not len(rows):
            break
        near = rows[np.bitwise_count(prints[rows] ^ prints[rows + step]) <= most_bits]
        if len(near):
            _merge(labels, node[near], node[near + step])
        step += 1
    moved = np.flatnonzero(labels != np.arange(len(labels)))
    return distinct[moved], distinct[labels[moved]]


def near_links(prints: DataFrame, most_bits: int, segments: int = SEGMENTS) -> DataFrame:
    """(a, b): links that connect all distinct fingerprints at most ``most_bits`` apart.

    Within a bucket a chain of near fingerprints gets a link to one of its
    members, not all pairs, so a large group of near copies stays small.
    """
    edges = [64 * part // segments for part in range(segments + 1)]
    radius = most_bits // segments

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("fingerprint").to_numpy().view(np.uint64)
            for segment, (low, high) in enumerate(zip(edges, edges[1:])):
                value = own >> np.uint64(low) & np.uint64((1 << high - low) - 1)
                balls = [bits for size in range(radius + 1) for bits in combinations(range(high - low), size)]
                for bits in balls:
                    flip = np.uint64(sum(1 << bit for bit in bits))
                    # Of two values that differ, one has a 0 at the first differing bit; it looks up the other.
                    asks = np.ones(len(own), bool) if not bits else value >> np.uint64(bits[0]) & np.uint64(1) == 0
                    bucket = ((value[asks] ^ flip) * np.uint64(segments) + np.uint64(segment)).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket), pa.array(own[asks].view(np.int64)),
                         pa.array(np.full(len(bucket), bool(bits)))], names=["bucket", "fingerprint", "probe"])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches, schema=pa.schema(
            [("bucket", pa.int64()), ("fingerprint", pa.int64()), ("probe", pa.bool_())]))
        if held.num_rows:
            a, b = _bucket_links(held["bucket"].to_numpy(), held["fingerprint"].to_numpy().view(np.uint64),
                                 held["probe"].to_numpy(), most_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])
    return (prints.select("fingerprint").distinct()
            .mapInArrow(spread, "bucket long, fingerprint long, probe boolean")
            .repartition("bucket").mapInArrow(link, "a long, b long"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): the lowest node of the component of every node in (a, b) links.

    Each round points a node's neighbours at its lowest neighbour, first the
    higher ones and then the others, until nothing moves. Rounds are written to
    shared storage, so none repeats the ones before it.
    """
    def pointed(edges: DataFrame) -> DataFrame:
        """Neighbours of each node ``u``, and ``u`` itself, to the lowest of them."""
        lowest = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
        return edges.join(lowest, "u")

    edges = saved(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                  .where("u != v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = pointed(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        small = pointed(large)
        edges = saved(small.select(F.col("v").alias("u"), F.col("low").alias("v"))
                      .unionByName(small.select("u", F.col("low").alias("v"))).where("u != v").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = state


def component_roots(prints: DataFrame, most_bits: int) -> DataFrame:
    """(fingerprint, root): the lowest fingerprint that chains of near ones reach from each."""
    roots = connected_components(near_links(prints, most_bits))
    return saved(prints.select("fingerprint").distinct()
                 .join(roots, F.col("fingerprint") == F.col("node"), "left")
                 .select("fingerprint", F.coalesce("root", "fingerprint").alias("root")), "fingerprint-roots")


def near_copy_groups(documents: DataFrame, shingle_words: int = 4, most_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id): documents that chains of near copies connect.

    ``component_id`` is the smallest ``doc_id`` of the component. Texts without
    words (null, empty, blank) share fingerprint 0. Texts with fewer words than
    a shingle are one shingle. Repeated rows each appear. Only ``doc_id`` and
    ``text`` are read.
    """
    prints = saved(fingerprints(documents, shingle_words), "fingerprints")
    roots = component_roots(prints, most_bits)
    own = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).join(roots, "fingerprint")
    first = own.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (prints.join(roots.join(first, "root"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def keep_one_of_each(documents: DataFrame, shingle_words: int = 4, most_bits: int = 4) -> DataFrame:
    """The document with the smallest ``doc_id`` of each component; columns unchanged.

    Of rows that share the id and the text, one stays.
    """
    key = F.xxhash64("text").alias("text_key")
    prints = saved(fingerprints(documents.select("doc_id", "text", key), shingle_words, "text_key"), "fingerprints")
    first = (component_roots(prints, most_bits).join(prints, "fingerprint")
             .groupBy("root").agg(F.min(F.struct("doc_id", "text_key")).alias("kept"))
             .select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_key").alias("kept_key")))
    # Packed into one column, the documents' own names can't clash with those used here.
    packed = documents.select("doc_id", key, F.struct("*").alias("document"))
    return (packed.join(first, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_key") == F.col("kept_key")),
                        "left_semi")
            .dropDuplicates(["doc_id", "text_key"]).select("document.*"))


def near_copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and its component of near copies."""
    return (near_copy_groups(read_table(spark, folder, "documents"))
            .withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))))
