"""Merkle proofs against a tree built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from ludica.llm.manifest import fold, path_digest, prove_rows, row_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree string, place long, digest string, path string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """The root and each node's siblings by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for start in runs:
            run = nodes[start:start + 8]
            for k in range(len(run)):
                for i in members[start + k]:
                    paths[i].append(("".join(run[:k]), "".join(run[k + 1:])))
        nodes, members = ([h(*nodes[s:s + 8]) for s in runs], [sum(members[s:s + 8], []) for s in runs])
    return nodes[0], paths


def expected(rows):
    branches = sorted({r[2] for r in rows}, key=lambda b: (b is not None, (b or "").encode()))
    members = {b: sorted((r for r in rows if r[2] == b), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for b in branches}
    trees = {b: tree([leaf(r) for r in members[b]]) for b in branches}
    root, above = tree([trees[b][0] for b in branches])
    return sorted((str(r[0]), leaf(r), trees[b][0], root, h(*(left + right for left, right in path + up)))
                  for b, up in zip(branches, above) for r, path in zip(members[b], trees[b][1]))


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, "x", "x") for r in rows], SCHEMA)


def check(spark, rows):
    proofs = prove_rows(table(spark, rows), carry=("tree", "digest"))
    got = proofs.withColumn("siblings", path_digest("path")).withColumn("folded", fold("leaf", "path")).collect()
    assert all(r["folded"] == r["root"] and (r["tree"], r["digest"]) == ("x", "x") for r in got)
    assert sorted((str(r["doc_id"]), r["leaf"], r["subroot"], r["root"], r["siblings"]) for r in got) == expected(rows)


def test_proofs_equal_a_plain_tree(spark):
    odd = [(None, None, None, None, None), (3, "b", None, 1, ""), (3, "b", None, 1, ""), (-4, "é", "", 0, "é\n")]
    many = [(i * 7 % 600, "s", ("de", "en", "en", "en")[i % 4], i, f"text {i}") for i in range(600)]
    check(spark, [*odd, *many, (1, "a", "zz", 5, "a lone row"), (9, "a", "é", 5, "x"), (8, "a", "é", 5, "x" * 100_000)])


def test_few_rows(spark):
    check(spark, [(1, "a", "en", 2, "only")])
    check(spark, [(i, "a", "en", 2, "t") for i in range(8)])
    check(spark, [(i, "a", str(i), 2, "t") for i in range(9)])
    empty = prove_rows(table(spark, []), carry=("tree",))
    assert empty.columns == ["doc_id", "leaf", "subroot", "root", "path", "tree"] and empty.count() == 0


def test_a_changed_text_misses_the_root(spark):
    rows = [(i, "a", "en", 2, f"Text {i}") for i in range(20)]
    copy = table(spark, rows).withColumn("received", row_digest({"text": F.when(F.col("doc_id") == 7, "text 7").otherwise(F.col("text"))}))
    got = prove_rows(copy, carry=("received",)).where(fold("received", "path") != F.col("root")).collect()
    assert [r["doc_id"] for r in got] == [7]
