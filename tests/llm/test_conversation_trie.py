"""The trie of conversations against one built in plain Python; all turns are made up."""

import hashlib
import random
import re

import pytest

from ludica.llm import conversation_trie as trie

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, sequence string, depth string, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(conversations):
    nodes, children, leaves, saved = {}, {}, {}, {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(conv_id)
    for node in sorted(nodes, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        saved[node] = sum(saved[c] for c in below)
        if node:
            saved[node] += (len(nodes[node]) - 1) * len(WORD.findall(node[-1][1]))
            children.setdefault(node[:-1], []).append(node)
    ends = {n: ",".join(str(c) for c in sorted(m) if conversations[c] == n) for n, m in nodes.items()}
    return sorted((min(m), len(n), min(nodes[n[:-1]]) if n else -1, len(m), len(children.get(n, [])), leaves[n], saved[n],
                   hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in nodes.items())


def rows(spark, conversations, extra=()):
    return spark.createDataFrame([(c, list(t), "x", "x", "x") for c, t in conversations.items()] + list(extra), SCHEMA)


def found(frame):
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.conversation_trie(frame).collect())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(4)
    texts = ["hello there", "", "é  ü", "a b c", "long " * 3000]
    many = {i: tuple((rng.choice("ua"), rng.choice(texts)) for _ in range(rng.randint(0, 4))) for i in range(400)}
    # A third of all conversations are the same one, and one is very long.
    many |= {i: (("u", "hello there"), ("a", "same"), ("u", "again")) for i in range(1000, 1200)}
    return many | {-5: tuple(("u", str(i)) for i in range(700)), 2000: ()}


def test_trie_equals_a_plain_one(spark, conversations):
    repeated = [(2000, None, "y", "y", "y"), (None, [("u", "no id")], "x", "x", "x"), (1001, list(conversations[1001]), "y", "x", "x")]
    assert found(rows(spark, conversations, repeated)) == expected(conversations)


def test_many_small_shards_and_batches(spark, conversations, monkeypatch):
    monkeypatch.setattr(trie, "SHARD_BYTES", 900)
    monkeypatch.setattr(trie, "SAMPLE_BYTES", 20_000)
    assert found(rows(spark, conversations)) == expected(conversations)


def test_null_turns_are_empty_and_no_table_has_no_nodes(spark):
    odd = spark.createDataFrame([(1, [(None, None)], "", "", ""), (2, [("", "")], "", "", ""), (3, None, "", "", "")], SCHEMA)
    assert found(odd) == expected({1: (("", ""),), 2: (("", ""),), 3: ()})
    assert found(odd.limit(0)) == []
