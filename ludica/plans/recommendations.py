"""Recommendation jobs over a folder of input tables (catalog_history, stop_words, name_lookups)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludica.operators import similarity as ops
from ludica.operators.history import current_catalog
from ludica.session import new_work_dir, written_once
from ludica.sources.tables import read_table

DEFAULT_GAME = "Lunar Harbor Online"


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_catalog(read_table(spark, root, "catalog_history"))


def _stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")


def _vectors(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The current catalog and its vectors, each computed once and stored.

    Scoring reads both several times (queries, candidates, attributes), so
    they are not recomputed per use. As Parquet they take a fraction of a
    checkpoint's disk, and each use reads only its columns.
    """
    current = written_once(_current(spark, root), "current-catalog")
    return current, written_once(ops.tfidf_vectors(current, _stop_words(spark, root)), "vectors")


def feature_text(spark: SparkSession, root: str) -> DataFrame:
    return ops.feature_text(_current(spark, root))


def feature_tokens(spark: SparkSession, root: str) -> DataFrame:
    return ops.feature_tokens(_current(spark, root), _stop_words(spark, root))


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.term_counts(_current(spark, root), _stop_words(spark, root))


def build_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return ops.build_vocabulary(term_counts(spark, root))


def idf_weights(spark: SparkSession, root: str) -> DataFrame:
    current = _current(spark, root)
    vocab = ops.build_vocabulary(ops.term_counts(current, _stop_words(spark, root)))
    return ops.idf_weights(vocab, ops.document_count(current))


def tfidf_vectors(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Build the vectors and the vocabulary with IDF, write both as tables, return the vectors."""
    work_dir = work_dir or new_work_dir(spark, "tfidf")
    current = _current(spark, root)
    vectors, vocab = ops.tfidf_model(current, _stop_words(spark, root))
    vocab.write.mode("overwrite").parquet(f"{work_dir}/vocabulary")
    vectors.write.mode("overwrite").parquet(f"{work_dir}/vectors")
    return spark.read.parquet(f"{work_dir}/vectors")


def cosine_pairs(spark: SparkSession, root: str) -> DataFrame:
    return ops.cosine_pairs(_vectors(spark, root)[1])


def find_game_by_name(spark: SparkSession, root: str) -> DataFrame:
    return ops.find_game_by_name(_current(spark, root), read_table(spark, root, "name_lookups"))


def approx_similar_games_recall(spark: SparkSession, root: str, top_n: int = 5) -> DataFrame:
    """Recall of the approximate neighbour table against the exact one, per app."""
    current, vectors = _vectors(spark, root)
    return ops.neighbour_recall(current, ops.similar_games_table(current, vectors, top_n),
                                ops.approx_similar_games(current, vectors, top_n))


def store_neighbour_table(spark: SparkSession, root: str, store: str, top_n: int = 5) -> None:
    """Write the current catalog and its neighbour table under ``store``, to answer names from."""
    current, vectors = _vectors(spark, root)
    current.write.mode("errorifexists").parquet(f"{store}/catalog")
    ops.similar_games_table(current, vectors, top_n).write.mode("errorifexists").parquet(f"{store}/neighbours")


def recommend_from_neighbour_table(spark: SparkSession, store: str, name: str = DEFAULT_GAME) -> DataFrame:
    """The games most like the named one, read from what :func:`store_neighbour_table` wrote."""
    return ops.recommend_from_table(spark.read.parquet(f"{store}/catalog"), spark.read.parquet(f"{store}/neighbours"),
                                    name)


def recommend_similar_games(spark: SparkSession, root: str, name: str = DEFAULT_GAME, top_n: int = 5) -> DataFrame:
    current, vectors = _vectors(spark, root)
    return ops.recommend_similar_games(current, vectors, name, top_n)


def recommend_for_lookups(spark: SparkSession, root: str) -> DataFrame:
    current, vectors = _vectors(spark, root)
    return ops.recommend_for_lookups(current, vectors, read_table(spark, root, "name_lookups"))


def similar_games_table(spark: SparkSession, root: str, top_n: int = 5, work_dir: str | None = None) -> DataFrame:
    """Precompute and write every current game's neighbour list; return the written table."""
    work_dir = work_dir or new_work_dir(spark, "neighbours")
    current, vectors = _vectors(spark, root)
    table = ops.similar_games_table(current, vectors, top_n)
    table.write.mode("overwrite").parquet(f"{work_dir}/similar_games")
    return spark.read.parquet(f"{work_dir}/similar_games").select(
        "query_appid", F.col("rank").cast("int"), "appid", "similarity_score")


def cheaper_alternatives(spark: SparkSession, root: str, top_n: int = 5) -> DataFrame:
    """The most similar games that cost less, for every current game."""
    return ops.cheaper_alternatives(*_vectors(spark, root), top_n)


def recommend_with_reviews(spark: SparkSession, root: str, top_n: int = 5) -> DataFrame:
    """Every current game's most similar games by genres and tags, reviews and playtime."""
    current, vectors = _vectors(spark, root)
    return ops.similar_games_table(current, ops.with_reception(current, vectors), top_n)


def game_name_choices(spark: SparkSession, root: str) -> DataFrame:
    return ops.game_name_choices(_current(spark, root))


def approx_similar_games(spark: SparkSession, root: str, top_n: int = 5) -> DataFrame:
    """Approximate neighbour table: each app scored only against apps of its nearest clusters."""
    current, vectors = _vectors(spark, root)
    return ops.approx_similar_games(current, vectors, top_n)

_CURRENT_NAMES = """
WITH cur AS (SELECT appid, arg_max(name, valid_from) AS name FROM catalog_history WHERE is_active GROUP BY appid)
"""

# Reference SQL: each request's name resolved to the lowest current appid with that name, ignoring case.
FIND_GAME_BY_NAME_SQL = _CURRENT_NAMES + """,
idx AS (SELECT lower(name) AS lname, min(appid) AS appid FROM cur WHERE name IS NOT NULL GROUP BY 1)
SELECT l.request_id, idx.appid FROM name_lookups l
LEFT JOIN idx ON idx.lname = lower(l.game_name) AND l.game_name <> ''
"""

# Reference SQL: current names numbered by code point, NULL names last.
GAME_NAME_CHOICES_SQL = _CURRENT_NAMES + """
SELECT row_number() OVER (ORDER BY name ASC NULLS LAST) AS position, name FROM cur
"""

# Current catalog rows: per appid the active row with the latest valid_from.
_CURRENT = """
WITH cur AS (
  SELECT DISTINCT ON (appid) * FROM catalog_history WHERE is_active ORDER BY appid, valid_from DESC
)"""

# Word characters and white space as the feature text keeps them (Unicode letters and digits,
# underscore, and Python's white space).
_PUNCTUATION_RE2 = r"[^\p{L}\p{N}_\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]"

# Reference SQL: each current app's genre and tag text, lower-cased, punctuation deleted.
FEATURE_TEXT_SQL = _CURRENT + f"""
SELECT appid,
  regexp_replace(lower(array_to_string(genre, ' ')), '{_PUNCTUATION_RE2}', '', 'g') || ' ' ||
  regexp_replace(lower(array_to_string(tags, ' ')), '{_PUNCTUATION_RE2}', '', 'g') AS features
FROM cur
"""

_FEATURES = _CURRENT + f""",
ft AS (
  SELECT appid,
    regexp_replace(lower(array_to_string(genre, ' ')), '{_PUNCTUATION_RE2}', '', 'g') || ' ' ||
    regexp_replace(lower(array_to_string(tags, ' ')), '{_PUNCTUATION_RE2}', '', 'g') AS features
  FROM cur
), tok AS (
  SELECT appid, unnest(regexp_extract_all(features, '[\\p{{L}}\\p{{N}}_]{{2,}}')) AS term FROM ft
), tc AS (
  SELECT appid, term, count(*) AS tf FROM tok WHERE term NOT IN (SELECT word FROM stop_words) GROUP BY ALL
), vocab AS (
  SELECT term, sum(tf) AS total, count(*) AS df FROM tc GROUP BY term ORDER BY total DESC, term LIMIT 5000
), idf AS (
  SELECT term, ln((1 + (SELECT count(*) FROM cur)) / (1 + df)) + 1 AS idf FROM vocab
), w AS (
  SELECT tc.appid, tc.term, tc.tf * idf.idf AS w FROM tc JOIN idf USING (term)
)"""

# Reference SQL: term frequencies per current app, stop words removed.
TERM_COUNTS_SQL = _FEATURES + "\nSELECT appid, term, tf FROM tc"

# Reference SQL: the 5,000 most frequent terms by total count, ties by term.
BUILD_VOCABULARY_SQL = _FEATURES + "\nSELECT term, total, df FROM vocab"

# Reference SQL: smoothed IDF plus one per vocabulary term.
IDF_WEIGHTS_SQL = _FEATURES + "\nSELECT term, idf FROM idf"

# Reference SQL: unit-length TF-IDF weights over the vocabulary.
TFIDF_VECTORS_SQL = _FEATURES + """
SELECT appid, term, w / sqrt(sum(w * w) OVER (PARTITION BY appid)) AS weight FROM w"""

# Reference SQL: every pair that shares a term, the dearer app's best partners kept.
CHEAPER_ALTERNATIVES_SQL = _FEATURES + """,
v AS (SELECT appid, term, w / sqrt(sum(w * w) OVER (PARTITION BY appid)) AS weight FROM w),
pairs AS (
  SELECT q.appid AS query_appid, c.appid, any_value(cc.price) AS price, sum(q.weight * c.weight) AS score
  FROM v q JOIN v c USING (term) JOIN cur qc ON qc.appid = q.appid JOIN cur cc ON cc.appid = c.appid
  WHERE cc.price < qc.price GROUP BY q.appid, c.appid)
SELECT query_appid, row_number() OVER (PARTITION BY query_appid ORDER BY round(score, 6) DESC, appid) AS rank,
  appid, price, score AS similarity_score
FROM pairs QUALIFY rank <= 5
"""
