"""A dataset manifest as a Merkle tree, with a proof for every document.

Each branch of the dataset, one language for instance, is a tree over the
digests of its rows, and the branches' roots are the leaves of the tree above.
A proof is what lies beside a row's path to the root: whoever knows the root
can check one row without the others.

Proofs come from pointer jumping. Every inner node starts with a pointer to its
parent and the siblings that it passes on the way. Joining the nodes with
themselves doubles the distance of all pointers and puts the siblings of both
parts in a row, so a tree of height h takes log2(h) joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ludica.llm.saved import saved
from ludica.operators.numbering import number_rows

# Columns of a document that its digest covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")
# Neighbours that share a parent.
FAN = 8
PROOF_SCHEMA = ("doc_id long, leaf string, subroot string, root string, "
                "path array<struct<left:string,right:string>>")


def row_digest(columns: dict[str, Column] | None = None) -> Column:
    """SHA-256 of a document's covered columns, each as its length in bytes, a colon and its text, or ``-`` if null.

    ``columns`` replaces some of them, by name.
    """
    values = [(columns or {}).get(c, F.col(c)).cast("string") for c in COVERED]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column | str, path: Column | str) -> Column:
    """The root that a row's digest leads to along its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def path_digest(path: Column | str) -> Column:
    """SHA-256 of all siblings of a proof in a row."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _runs(nodes: DataFrame, *more: str) -> DataFrame:
    """Neighbours that share a parent in one row; ``whole`` where a tree has only this one node."""
    children = F.sort_array(F.collect_list(F.struct("place", "digest", *more)))
    return (nodes.groupBy("tree", F.expr(f"place div {FAN}").alias("place")).agg(children.alias("children"))
            .withColumn("whole", (F.col("place") == 0) & (F.size("children") == 1)))


def _joined(children: Column) -> Column:
    return F.array_join(F.transform(children, lambda child: child["digest"]), "")


def _beside(at: Column) -> Column:
    """What lies left and right of the child at a place, from 0, among its parent's children."""
    children = F.col("children")
    return F.struct(_joined(F.slice(children, F.lit(1), at)).alias("left"),
                    _joined(F.slice(children, at + 2, F.lit(FAN))).alias("right"))


def _climb(nodes: DataFrame, level: int) -> tuple[list[DataFrame], DataFrame, int]:
    """Each node's link to its parent, the roots of all trees, and the highest level."""
    links, roots = [], []
    while True:
        runs = saved(_runs(nodes, "at"), "manifest-level")
        only = F.col("children")[0]
        roots.append(runs.where("whole").select("tree", only["digest"].alias("digest"), only["at"].alias("at")))
        runs = runs.where("NOT whole")
        if runs.isEmpty():
            return links, reduce(DataFrame.unionByName, roots), level
        level += 1
        at = F.struct("tree", F.lit(level).alias("level"), "place")
        nodes = runs.select("tree", "place", at.alias("at"), F.sha2(_joined(F.col("children")), 256).alias("digest"))
        links.append(runs.select("children", at.alias("ancestor"), F.posexplode("children"))
                     .select(F.col("col.at").alias("at"), "ancestor", F.array(_beside(F.col("pos"))).alias("path")))


def _paths(links: DataFrame) -> DataFrame:
    """(at, path): the siblings between every inner node and the root, by pointer jumping."""
    paths, distance = saved(links, "manifest-paths"), 1
    while not paths.where("ancestor IS NOT NULL").isEmpty():
        # Ancestors so far away are higher than the distance, so few nodes are asked by many.
        far = paths.where(F.col("at.level") > distance).select(
            F.col("at").alias("ancestor"), F.col("ancestor").alias("beyond"), F.col("path").alias("rest"))
        paths = saved(paths.join(far, "ancestor", "left")
                      .select("at", F.col("beyond").alias("ancestor"),
                              F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest")).alias("path")),
                      "manifest-paths")
        distance *= 2
    return paths.select("at", "path")


def prove_rows(documents: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, leaf, subroot, root, path, and the columns to carry): a proof for every document.

    Branches are the values of ``lang``, null first and the others by their
    bytes; within one, rows ascend by ``doc_id`` (null first), then by digest.
    Every eight neighbours, at a level's end fewer, hash to their parent until
    one node is left; a lone row is its branch's root and has an empty path as
    far as there. Repeated rows each have a place and a proof. An empty table
    has no root and gives no rows. Only the covered columns and those to carry
    are read; these must be sortable.
    """
    kept = [f"carried_{i}" for i in range(len(carry))]
    # Null comes before any text, and keys that are never null can be joined.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = documents.select("doc_id", row_digest().alias("digest"), tree.alias("tree"),
                              *[F.col(c).alias(k) for c, k in zip(carry, kept)])
    leaves = number_rows(leaves, ["tree"], [F.col("doc_id"), F.col("digest")], "place")
    runs = saved(_runs(leaves, "doc_id", *kept), "manifest-leaves")
    run_at = F.struct("tree", F.lit(1).alias("level"), "place").alias("at")
    first = runs.select("tree", "place", run_at, F.when(F.col("whole"), F.col("children")[0]["digest"])
                        .otherwise(F.sha2(_joined(F.col("children")), 256)).alias("digest"))

    links, subroots, level = _climb(first, 1)
    subroots = saved(subroots, "manifest-branches")
    places = number_rows(subroots, [], [F.col("tree")], "place")
    upper, top, _ = _climb(places.withColumn("tree", F.lit("top")), level)
    root = top.first()
    if root is None:
        return documents.select(*carry).limit(0).selectExpr(
            *[f"CAST(NULL AS {kind}) AS {name}" for name, kind in (c.split(" ", 1) for c in PROOF_SCHEMA.split(", "))],
            *[f"`{c}`" for c in carry])
    ends = top.select("at", F.lit(None).cast(dict(first.dtypes)["at"]).alias("ancestor"),
                      F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    paths = _paths(reduce(DataFrame.unionByName, [*links, *upper, ends]))

    proven = (runs.withColumn("at", run_at).join(paths, "at")
              .join(subroots.select("tree", F.col("digest").alias("subroot")), "tree")
              .select("children", "whole", "subroot", "path", F.posexplode("children")))
    path = F.when(F.col("whole"), F.col("path")).otherwise(F.concat(F.array(_beside(F.col("pos"))), "path"))
    return proven.select("col.doc_id", F.col("col.digest").alias("leaf"), "subroot", F.lit(root["digest"]).alias("root"),
                         path.alias("path"), *[F.col(f"col.{k}").alias(c) for c, k in zip(carry, kept)])
