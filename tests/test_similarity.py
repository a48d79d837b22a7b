"""TF-IDF vectors, cosine scores and top-N lists, against hand-computed values and brute force."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from ludica.operators import history, similarity as ops
from tests.helpers import day, history_rows

ITEMS = [
    (1, "Alpha", ["Action"], ["fps", "sci-fi"]),
    (2, "Beta", ["Action"], ["fps", "sci-fi"]),
    (3, "Gamma", ["Action", "Indie"], ["action", "co-op"]),
    (4, "Delta", ["Strategy"], ["4x", "turn-based"]),
    (5, "Empty", [], []),
    (6, "alpha", ["Free to Play"], ["fps"]),
]


@pytest.fixture(scope="module")
def model(spark):
    hist = history_rows(spark, [{"appid": a, "name": n, "genre": g, "tags": t, "valid_from": day(1)}
                                for a, n, g, t in ITEMS])
    current = history.current_catalog(hist)
    stops = spark.createDataFrame([("to",)], "word string")
    vectors, vocab = ops.tfidf_model(current, stops)
    return current, vectors, vocab


def test_tokens_and_weights(model):
    current, vectors, vocab = model
    idf = {r["term"]: r["idf"] for r in vocab.collect()}
    assert idf["action"] == pytest.approx(1.559616, abs=1e-6)
    assert idf["scifi"] == pytest.approx(1.847298, abs=1e-6)
    assert idf["coop"] == pytest.approx(2.252763, abs=1e-6)
    w = {r["term"]: r["weight"] for r in vectors.filter("appid = 1").collect()}
    assert w == pytest.approx({"action": 0.542092, "fps": 0.542092, "scifi": 0.642085}, abs=1e-6)
    text = {r["appid"]: r["features"] for r in ops.feature_text(current).collect()}
    assert text[3] == "action indie action coop"


def _recommend(model, name, n=3):
    current, vectors, _ = model
    rows = ops.recommend_similar_games(current, vectors, name, n).orderBy("rank").collect()
    return [(r["appid"], round(r["similarity_score"], 6)) for r in rows]


def test_recommendations(model):
    assert _recommend(model, "ALPHA") == [(2, 1.0), (3, 0.379243), (6, 0.238348)]
    assert _recommend(model, "Beta") == [(1, 1.0), (3, 0.379243), (6, 0.238348)]
    assert _recommend(model, "Gamma") == [(1, 0.379243), (2, 0.379243), (4, 0.0)]
    assert _recommend(model, "Empty") == [(1, 0.0), (2, 0.0), (3, 0.0)]
    assert _recommend(model, "Nope") == []


def test_lookups_and_names(spark, model):
    current, vectors, _ = model
    lookups = spark.createDataFrame(
        [(1, "ALPHA", 3), (2, "alpha ", 3), (3, None, 5), (4, "", 5), (5, "Gamma", 2)],
        "request_id bigint, game_name string, top_n int")
    found = {r["request_id"]: r["appid"] for r in ops.find_game_by_name(current, lookups).collect()}
    assert found == {1: 1, 2: None, 3: None, 4: None, 5: 3}
    lists = ops.recommend_for_lookups(current, vectors, lookups).collect()
    assert sorted((r["request_id"], r["rank"], r["appid"]) for r in lists) == [
        (1, 1, 2), (1, 2, 3), (1, 3, 6), (5, 1, 1), (5, 2, 2)]
    names = [(r["position"], r["name"]) for r in ops.game_name_choices(current).orderBy("position").collect()]
    assert [n for _, n in names] == ["Alpha", "Beta", "Delta", "Empty", "Gamma", "alpha"]


def _brute_force(current_rows, stop_words, top_n):
    token = re.compile(r"\w{2,}")
    docs = {}
    for r in current_rows:
        text = " ".join(r["genre"]).lower() + " " + " ".join(r["tags"]).lower()
        text = "".join(ch for ch in text if ch.isalnum() or ch == "_" or ch.isspace())
        docs[r["appid"]] = Counter(t for t in token.findall(text) if t not in stop_words)
    totals = Counter()
    dfs = Counter()
    for c in docs.values():
        totals.update(c)
        dfs.update(set(c))
    vocab = set(sorted(totals, key=lambda t: (-totals[t], t))[:5000])
    n = len(docs)
    vec = {}
    for a, c in docs.items():
        w = {t: tf * (math.log((1 + n) / (1 + dfs[t])) + 1) for t, tf in c.items() if t in vocab}
        norm = math.sqrt(sum(x * x for x in w.values()))
        vec[a] = {t: x / norm for t, x in w.items()} if norm else {}
    ids = sorted(docs)
    out = {}
    for q in ids:
        scores = [(round(sum(vec[q][t] * vec[b].get(t, 0.0) for t in vec[q]), 6), b) for b in ids if b != q]
        out[q] = [b for _, b in sorted(scores, key=lambda x: (-x[0], x[1]))[:top_n]]
    return out


def test_neighbour_table_matches_brute_force(spark, data_dir):
    hist = spark.read.parquet(str(data_dir / "sf0.001" / "catalog_history.parquet"))
    stops = spark.read.parquet(str(data_dir / "sf0.001" / "stop_words.parquet"))
    current = history.current_catalog(hist)
    vectors = ops.tfidf_vectors(current, stops)
    table = ops.similar_games_table(current, vectors, 5).collect()
    got = {}
    for r in sorted(table, key=lambda r: (r["query_appid"], r["rank"])):
        got.setdefault(r["query_appid"], []).append(r["appid"])
    expected = _brute_force(current.collect(), {r["word"] for r in stops.collect()}, 5)
    assert got == expected


def test_cosine_pairs_symmetric_and_bounded(model):
    _, vectors, _ = model
    pairs = {(r["query_appid"], r["appid"]): r["score"] for r in ops.cosine_pairs(vectors).collect()}
    assert pairs
    for (a, b), s in pairs.items():
        assert pairs[(b, a)] == pytest.approx(s)
        assert 0 < s <= 1 + 1e-12


def test_approximate_table_recall(spark, data_dir):
    hist = spark.read.parquet(str(data_dir / "sf0.01" / "catalog_history.parquet"))
    stops = spark.read.parquet(str(data_dir / "sf0.01" / "stop_words.parquet"))
    current = history.current_catalog(hist)
    vectors = ops.tfidf_vectors(current, stops).cache()
    exact = ops.similar_games_table(current, vectors, 5).collect()
    approx = ops.approx_similar_games(current, vectors, 5).collect()
    lists, last = {}, {}
    for r in exact:
        lists.setdefault(r["query_appid"], set()).add(r["appid"])
        if r["rank"] == 5:
            last[r["query_appid"]] = round(r["similarity_score"], 6)
    full = {q for q in lists if last.get(q, 0) > 0}
    hits = 0
    for r in approx:
        assert r["appid"] != r["query_appid"]
        q = r["query_appid"]
        if q in full and (r["appid"] in lists[q] or round(r["similarity_score"], 6) == last[q]):
            hits += 1
    assert hits / (5 * len(full)) >= 0.9


def test_an_app_of_stop_words_keeps_its_row(spark):
    current = history.current_catalog(history_rows(spark, [
        {"appid": 1, "genre": ["Free to Play"], "tags": ["free"], "valid_from": day(1)}]))
    stops = spark.createDataFrame([("free",), ("to",), ("play",)], "word string")
    assert [tuple(r) for r in ops.feature_tokens(current, stops).collect()] == [(1, [])]
    assert ops.term_counts(current, stops).count() == 0


def test_names_are_answered_from_the_stored_table(spark, model):
    current, vectors, _ = model
    table = ops.similar_games_table(current, vectors, 3)
    for name in ("ALPHA", "Gamma", "Nope"):
        stored = ops.recommend_from_table(current, table, name).orderBy("rank").collect()
        fresh = ops.recommend_similar_games(current, vectors, name, 3).orderBy("rank").collect()
        assert [r[:-1] for r in stored] == [r[:-1] for r in fresh]
        assert [r[-1] for r in stored] == pytest.approx([r[-1] for r in fresh])


def test_reception_tells_games_of_one_genre_apart(spark):
    # Alike in words; liked and played much, much, little, and unknown.
    received = {1: (990, 10, 6000), 2: (900, 100, 5000), 3: (10, 990, 5), 4: (None, None, None)}
    current = history.current_catalog(history_rows(spark, [
        {"appid": a, "positive": p, "negative": n, "average_forever": m, "valid_from": day(1)} for a, (p, n, m) in received.items()]))
    stops = spark.createDataFrame([("to",)], "word string")
    vectors = ops.with_reception(current, ops.tfidf_vectors(current, stops))
    lists = {(r["query_appid"], r["appid"]): r["similarity_score"] for r in ops.similar_games_table(current, vectors).collect()}
    assert lists[1, 2] > 0.98 and lists[1, 2] > lists[1, 3] > lists[1, 4] == pytest.approx(0.6)
    assert all(score <= 1 + 1e-9 for score in lists.values())
