"""Content-based recommendations: TF-IDF over genres and tags, cosine similarity, top N.

The vectoriser is computed relationally. Documents are the current catalog
rows; terms are words of two or more characters without stop words; the
vocabulary keeps the 5,000 terms with the greatest total count; the IDF is
smoothed, ``ln((1 + N) / (1 + df)) + 1``; vectors are L2-normalised over the
vocabulary. Cosine similarity of unit vectors is the sum of weight products
over shared terms.

Shuffles: the catalog is partitioned by ``appid`` once (current_catalog), and
tokenising, term counting and normalisation all keep that partitioning. The
vocabulary is at most ``max_features`` rows, so it is broadcast. Scores are
computed by joining query vectors with all vectors on ``term``; a single
query's vector is broadcast (bounded by the vocabulary), many queries shuffle
on ``term`` with adaptive skew handling for common terms. Top N per query uses
a row_number limit, which Spark applies partially before the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludica.functions.text import feature_text as feature_text_expr
from ludica.functions.text import tokens as tokens_expr
from ludica.operators.block_scoring import block_cosine_pairs, block_neighbours, block_top_cheaper, block_top_n, grouped_neighbours
from ludica.operators.numbering import number_rows

MAX_FEATURES = 5000
DEFAULT_TOP_N = 5


def feature_text(current: DataFrame) -> DataFrame:
    """Each current app's cleaned genre and tag text."""
    return current.select("appid", feature_text_expr(F.col("genre"), F.col("tags")).alias("features"))


def _token_rows(current: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(appid, pos, term) for every token, NULL in place of a stop word or of an app's missing tokens."""
    docs = feature_text(current)
    exploded = docs.select("appid", F.posexplode_outer(tokens_expr(F.col("features"))).alias("pos", "term"))
    stops = stop_words.select(F.col("word").alias("stop")).distinct()
    return (exploded.join(stops, F.col("term") == F.col("stop"), "left")
            .select("appid", "pos", F.when(F.col("stop").isNull(), F.col("term")).alias("term")))


def feature_tokens(current: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Each app's tokens in order, repeats kept, stop words removed (possibly empty)."""
    rows = _token_rows(current, stop_words)
    item = F.when(F.col("term").isNotNull(), F.struct("pos", "term"))
    grouped = rows.groupBy("appid").agg(F.array_sort(F.collect_list(item)).alias("t"))
    return grouped.select("appid", F.transform("t", lambda x: x["term"]).alias("tokens"))


def term_counts(current: DataFrame, stop_words: DataFrame) -> DataFrame:
    """(appid, term, tf): how often each token occurs in each document."""
    rows = _token_rows(current, stop_words).filter(F.col("term").isNotNull())
    return rows.groupBy("appid", "term").agg(F.count(F.lit(1)).alias("tf"))


def build_vocabulary(counts: DataFrame, max_features: int = MAX_FEATURES) -> DataFrame:
    """The ``max_features`` terms with the greatest total count (ties by term), with total and df."""
    stats = counts.groupBy("term").agg(F.sum("tf").cast("bigint").alias("total"),
                                       F.count(F.lit(1)).cast("bigint").alias("df"))
    return stats.orderBy(F.desc("total"), F.asc("term")).limit(max_features)


def idf_weights(vocabulary: DataFrame, n_docs: Column) -> DataFrame:
    """Smoothed IDF plus one for each vocabulary term."""
    n = n_docs.cast("double")
    idf = F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df").cast("double"))) + F.lit(1.0)
    return vocabulary.select("term", idf.alias("idf"))


def document_count(current: DataFrame) -> Column:
    """Number of documents, every current row counting, as a scalar subquery."""
    return current.select(F.count(F.lit(1))).scalar()


def tfidf_model(current: DataFrame, stop_words: DataFrame,
                max_features: int = MAX_FEATURES) -> tuple[DataFrame, DataFrame]:
    """(vectors (appid, term, weight), vocabulary with idf (term, total, df, idf))."""
    counts = term_counts(current, stop_words)
    vocab = build_vocabulary(counts, max_features)
    vocab_idf = vocab.join(idf_weights(vocab, document_count(current)), "term")
    weighted = counts.join(F.broadcast(vocab_idf.select("term", "idf")), "term").select(
        "appid", "term", (F.col("tf").cast("double") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("appid")))
    vectors = weighted.select("appid", "term", (F.col("w") / norm).alias("weight"))
    return vectors, vocab_idf


def tfidf_vectors(current: DataFrame, stop_words: DataFrame, max_features: int = MAX_FEATURES) -> DataFrame:
    return tfidf_model(current, stop_words, max_features)[0]


def cosine_pairs(vectors: DataFrame) -> DataFrame:
    """Cosine of every ordered pair of distinct apps that share a term (absent pairs score 0).

    Scored in bounded blocks (see :mod:`ludica.operators.block_scoring`), so a
    common term never puts its whole posting list squared into one task.
    """
    return block_cosine_pairs(vectors.select("appid").distinct(), vectors)


def name_index(current: DataFrame) -> DataFrame:
    """Lower-cased name -> lowest appid with that name; NULL names never match."""
    return (current.filter(F.col("name").isNotNull())
            .groupBy(F.lower("name").alias("lname")).agg(F.min("appid").alias("appid")))


def find_game_by_name(current: DataFrame, lookups: DataFrame, *others: str) -> DataFrame:
    """Each request's game name resolved to the lowest current appid with that name, ignoring case.

    ``others`` are columns of the lookups to keep.
    """
    req = lookups.select("request_id", *others, F.when(F.col("game_name") != "", F.lower("game_name")).alias("lname"))
    # Neither side is broadcast: requests grow with the log and names with the catalog.
    return req.join(name_index(current).hint("merge"), "lname", "left").select("request_id", "appid", *others)


def _scores(vectors: DataFrame, query_ids: DataFrame, broadcast_queries: bool) -> DataFrame:
    """(query_appid, appid, score) for every pair of a query and another app sharing a term."""
    qv = vectors.join(query_ids.select(F.col("query_appid").alias("appid")), "appid", "left_semi")
    qv = qv.select(F.col("appid").alias("query_appid"), "term", F.col("weight").alias("qw"))
    if broadcast_queries:
        qv = F.broadcast(qv)
    pairs = vectors.join(qv, "term").filter(F.col("query_appid") != F.col("appid"))
    return pairs.groupBy("query_appid", "appid").agg(F.sum(F.col("qw") * F.col("weight")).alias("score"))


def neighbours(current: DataFrame, vectors: DataFrame, query_ids: DataFrame, top_n: int = DEFAULT_TOP_N,
               broadcast_queries: bool = False) -> DataFrame:
    """(query_appid, rank, appid, similarity_score): the ``top_n`` apps most like each query.

    Ranking is by score rounded to 6 decimals, descending, then appid. When
    fewer than ``top_n`` apps score above zero, zero-score apps fill the list in
    appid order; those always come from the ``top_n + 1`` lowest appids.
    """
    queries = query_ids.select("query_appid").distinct()
    scores = _scores(vectors, queries, broadcast_queries)
    rounded = F.round("score", 6)
    order = Window.partitionBy("query_appid").orderBy(rounded.desc(), F.col("appid").asc())
    best = (scores.filter(rounded > 0).withColumn("r", F.row_number().over(order))
            .filter(F.col("r") <= top_n))
    lists = best.groupBy("query_appid").agg(
        F.array_sort(F.collect_list(F.struct("r", "appid", F.col("score").alias("s")))).alias("top"))

    lowest = current.select("appid").orderBy("appid").limit(top_n + 1)
    lowest_ids = lowest.select(F.sort_array(F.collect_list("appid"))).scalar()

    full = queries.join(lists, "query_appid", "left").withColumn("lowest", lowest_ids)
    top = F.coalesce(F.col("top"), F.array().cast("array<struct<r:int,appid:bigint,s:double>>"))
    top_ids = F.transform(top, lambda x: x["appid"])
    fill = F.filter("lowest", lambda x: (x != F.col("query_appid")) & ~F.array_contains(top_ids, x))
    fill = F.transform(fill, lambda x: F.struct(F.lit(0).alias("r"), x.alias("appid"), F.lit(0.0).alias("s")))
    ranked = F.slice(F.concat(top, fill), 1, top_n)
    out = full.select("query_appid", F.posexplode(ranked).alias("i", "x"))
    return out.select("query_appid", (F.col("i") + 1).cast("int").alias("rank"),
                      F.col("x.appid").alias("appid"), F.col("x.s").alias("similarity_score"))


def resolve_name(current: DataFrame, name: str) -> DataFrame:
    """The query item for a name: the lowest current appid whose lower-cased name matches (0 or 1 row)."""
    if name is None or name == "":
        return current.sparkSession.createDataFrame([], "query_appid bigint")
    hits = current.filter(F.col("name").isNotNull() & (F.lower("name") == F.lower(F.lit(name))))
    return hits.groupBy().agg(F.min("appid").alias("query_appid")).filter(F.col("query_appid").isNotNull())


def recommend_similar_games(current: DataFrame, vectors: DataFrame, name: str,
                            top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``top_n`` current games most similar to the named one, with their genres, tags and scores."""
    query = resolve_name(current, name)
    top = neighbours(current, vectors, query, top_n, broadcast_queries=True)
    attrs = current.select("appid", "name", "genre", "tags")
    return top.join(attrs, "appid").select("rank", "appid", "name", "genre", "tags", "similarity_score")


def recommend_for_lookups(current: DataFrame, vectors: DataFrame, lookups: DataFrame) -> DataFrame:
    """Every logged lookup answered with its own top_n list, in one batch."""
    resolved = find_game_by_name(current, lookups, "top_n").filter(F.col("appid").isNotNull())
    max_n = resolved.agg(F.max("top_n")).first()[0] or 0
    if max_n <= 0:
        return current.sparkSession.createDataFrame(
            [], "request_id bigint, rank int, appid bigint, similarity_score double")
    lists = block_top_n(resolved.select("appid"), current, vectors, int(max_n))
    joined = resolved.select("request_id", F.col("appid").alias("query_appid"), "top_n").join(lists.hint("merge"), "query_appid")
    return joined.filter(F.col("rank") <= F.col("top_n")).select("request_id", "rank", "appid", "similarity_score")


def recommend_from_table(current: DataFrame, neighbour_table: DataFrame, name: str) -> DataFrame:
    """The stored neighbours of the named game with their genres and tags; nothing is scored.

    ``neighbour_table`` holds (query_appid, rank, appid, similarity_score) rows
    of :func:`similar_games_table`, ``current`` the catalog they were made from.
    """
    stored = neighbour_table.join(F.broadcast(resolve_name(current, name)), "query_appid")
    return (F.broadcast(stored).join(current.select("appid", "name", "genre", "tags"), "appid")
            .select("rank", "appid", "name", "genre", "tags", "similarity_score"))


def similar_games_table(current: DataFrame, vectors: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``top_n`` neighbours of every current game, scored exactly in bounded blocks."""
    return block_neighbours(current, vectors, top_n)


def cheaper_alternatives(current: DataFrame, vectors: DataFrame, top_n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``top_n`` games most like each current game among all that cost less and share a feature word with it."""
    return block_top_cheaper(current, vectors, top_n)


def with_reception(current: DataFrame, vectors: DataFrame, reviews_weight: float = 0.2, playtime_weight: float = 0.2,
                   longest_playtime: int = 60_000) -> DataFrame:
    """Feature vectors that also tell how a game is received: by its reviews and by how long it is played.

    Each measure is a share from 0 to 1, stored as a direction in a plane of its
    own: the product of two is 1 for equal shares and falls to 0 for opposite
    ones. The product of two whole vectors is then the weighted mean of the
    similarities by words, reviews and playtime. A game without words, or with a
    missing measure, gets nothing for that part.

    The review share counts one more review of each kind, so that a few reviews
    say little. Playtime is the average in minutes, on a logarithmic scale up to
    ``longest_playtime``.
    """
    positive, negative = F.greatest("positive", F.lit(0)), F.greatest("negative", F.lit(0))
    liked = F.when(F.col("positive").isNotNull() & F.col("negative").isNotNull(), (positive + 1) / (positive + negative + 2))
    minutes = F.greatest("average_forever", F.lit(0))
    played = F.when(F.col("average_forever").isNotNull(), F.least(F.log1p(minutes) / math.log1p(longest_playtime), F.lit(1.0)))
    # Words never hold a space, so these names are free.
    entries = []
    for name, share, weight in (("liked", liked, reviews_weight), ("played", played, playtime_weight)):
        angle = share * (math.pi / 2)
        entries += [F.struct(F.lit(f"{name} {axis}").alias("term"), (part * math.sqrt(weight)).alias("weight"))
                    for axis, part in (("across", F.cos(angle)), ("up", F.sin(angle)))]
    reception = current.select("appid", F.explode(F.array(*entries)).alias("e")).select("appid", "e.*").where("weight IS NOT NULL")
    words = math.sqrt(1 - reviews_weight - playtime_weight)
    return vectors.select("appid", "term", (F.col("weight") * words).alias("weight")).unionByName(reception)


def neighbour_recall(current: DataFrame, exact: DataFrame, approximate: DataFrame) -> DataFrame:
    """Per app, how many of its exact neighbours the approximate table finds.

    Neighbours are entries of the exact list that score above 0. An approximate
    entry counts as found when it scores at least as high as the lowest of them,
    so a tied one is as good.
    """
    score = F.round("similarity_score", 6)
    lists = exact.where(score > 0).groupBy("query_appid").agg(
        F.count("*").cast("int").alias("neighbours"), F.min(score).alias("lowest"))
    found = (approximate.where(score > 0).join(lists, "query_appid").where(score >= F.col("lowest"))
             .groupBy("query_appid").agg(F.count("*").cast("int").alias("found")))
    return (current.select(F.col("appid").alias("query_appid"))
            .join(lists, "query_appid", "left").join(found, "query_appid", "left")
            .select("query_appid", F.coalesce("neighbours", F.lit(0)).alias("neighbours"),
                    F.coalesce("found", F.lit(0)).alias("found"))
            .withColumn("recall", F.try_divide("found", "neighbours")))


def game_name_choices(current: DataFrame) -> DataFrame:
    """All current names numbered from 1 in code-point order, NULL names last."""
    numbered = number_rows(current.select("appid", "name"), [],
                           [F.asc_nulls_last("name"), F.col("appid")], name="rn")
    return numbered.select((F.col("rn") + 1).alias("position"), "name")


def approx_similar_games(current: DataFrame, vectors: DataFrame, top_n: int = DEFAULT_TOP_N,
                         signature_terms: int = 6, block_size: int | None = None) -> DataFrame:
    """An approximate neighbour table: exact scores, candidates only through signature terms.

    An app's signature is its ``signature_terms`` highest-weight terms (ties
    by term): its rarest or most repeated words. Apps are grouped by signature
    term, and each app is scored exactly against the apps that share one of
    its signature terms in theirs, in bounded NumPy blocks per term group.
    Pairs linked only by words outside both signatures (mostly common genre
    words) are never scored, so the work is the sum over terms of the squared
    signature frequency rather than N * N. Returned scores are exact cosines;
    lists are ranked as in :func:`similar_games_table`; a neighbour sharing no
    signature term is missed.
    """
    by_weight = Window.partitionBy("appid").orderBy(F.col("weight").desc(), F.col("term").asc())
    signature = (vectors.withColumn("k", F.row_number().over(by_weight))
                 .filter(F.col("k") <= signature_terms)
                 .select(F.col("term").alias("grp"), "appid"))
    return grouped_neighbours(signature, vectors, top_n, block_size)
