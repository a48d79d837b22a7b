"""Secret scans: known credential shapes, plus strings that read like random characters.

A candidate string counts as random when a character Markov model of random
strings explains it better than one of ordinary strings. Both models are
trained from labelled samples; every step is a native Spark expression.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ludica.llm.saved import saved
from ludica.sources.tables import read_table

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"([A-Za-z0-9+/_.=-]+)")
# Runs that are too short are left out by the patterns themselves.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KNOWN = f"(?:{ASSIGN})|{ACCESS}|{HEX}"
SHORTEST_VALUE = 6
SHORTEST_RANDOM = 20

# Unbroken strings that the Markov models judge, and those that serve as samples of ordinary ones.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
SAMPLED = r"[A-Za-z0-9+/_=-]{12,}"
# Nearly all secrets of unknown shape have a letter right after a digit; as samples they would pass for ordinary.
MIXED = r"[0-9][A-Za-z]"

# Names of things, as random as secrets but made to be shown.
UUID = r"(?i)(?<![0-9a-z])[0-9a-f]{8}-(?:[0-9a-f]{4}-){3}[0-9a-f]{12}(?![0-9a-z])"

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
# The group of every place in the alphabet: others, small letters, capitals, digits and signs.
GROUPS = [0] + [1] * 26 + [2] * 26 + [3] * 10 + [4] * 5
# Mean log-likelihood ratio per character pair, in nats, above which a string counts as random.
LEAST_RATIO = 0.5

_SPANS = "array<struct<start:int,kind:int,end:int,value:string>>"
KINDS = ("assign", "access", "hex", "random")


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """All leftmost non-overlapping matches with their places in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        piece["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["spans"], F.array(span)).cast(_SPANS).alias("spans"))

    pieces = F.zip_with(found, gaps, lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))
    placed = F.aggregate(F.filter(pieces, lambda piece: piece["match"].isNotNull()), nothing, add,
                         lambda end: end["spans"])
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(_SPANS))


def known_spans(text: Column) -> Column:
    """Spans of the known credential shapes; an assigned value needs six characters or more."""
    assigned = F.filter(_spans(text, ASSIGN, 0),
                        lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 2)) >= SHORTEST_VALUE)
    return F.concat(assigned, _spans(text, ACCESS, 1), _spans(text, HEX, 2))


def _pairs(text: Column) -> Column:
    """Numbers of the character pairs of a string, from the alphabet's order; other characters share one place."""
    def place(at: Column) -> Column:
        return F.instr(F.lit(ALPHABET), F.substring(text, at, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), F.length(text) - 1),
                       lambda at: place(at) * (len(ALPHABET) + 1) + place(at + 1))


def _log_chances(seen: dict[int, int]) -> list[float]:
    """Log-probability of the second character of every pair after the first, from the pairs' counts.

    Rare pairs lean on how often their groups follow each other, and on how
    common the second character is in its group. So a few digits among the
    samples do not make digits likely within words.
    """
    width, groups = len(GROUPS), max(GROUPS) + 1
    singles, totals = [1] * width, [0] * width
    moves = [[1] * groups for _ in range(groups)]
    for pair, count in seen.items():
        first, second = divmod(pair, width)
        singles[second] += count
        totals[first] += count
        moves[GROUPS[first]][GROUPS[second]] += count
    sizes = [sum(single for single, group in zip(singles, GROUPS) if group == wanted) for wanted in range(groups)]

    def chance(first: int, second: int) -> float:
        after, group = moves[GROUPS[first]], GROUPS[second]
        alone = after[group] / sum(after) * singles[second] / sizes[group]
        return (seen.get(first * width + second, 0) + width * alone) / (totals[first] + width)
    return [log(chance(first, second)) for first in range(width) for second in range(width)]


def markov_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, random over ordinary, from (value, is_random) samples.

    The table has one number per pair of the alphabet, whatever the samples'
    number. Each character starts from one imaginary count, so without samples
    all ratios are 0 and nothing counts as random.
    """
    counts = (samples.where(F.length("value") >= 2)
              .select("is_random", F.explode(_pairs(F.col("value"))).alias("pair"))
              .groupBy("pair").agg(F.count_if("is_random").alias("random"),
                                   F.count_if(~F.col("is_random")).alias("ordinary")).collect())
    random, ordinary = (_log_chances({row["pair"]: row[kind] for row in counts}) for kind in ("random", "ordinary"))
    return [a - b for a, b in zip(random, ordinary)]


def randomness(value: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio per character pair of a string of two characters or more."""
    table = F.lit(ratios)
    total = F.aggregate(_pairs(value), F.lit(0.0), lambda so_far, pair: so_far + F.get(table, pair))
    return total / (F.length(value) - 1)


def _random_spans(candidates: Column, ratios: list[float]) -> Column:
    """Candidates that read like random characters once UUIDs are taken out of them."""
    # The rest is worked out first, as the models look at it once a character.
    judged = F.transform(candidates, lambda span: F.struct(
        span.alias("span"), F.regexp_replace(span["value"], UUID, "").alias("rest")))
    random = F.filter(judged, lambda one: (F.length(one["rest"]) >= SHORTEST_RANDOM)
                      & (randomness(one["rest"], ratios) >= LEAST_RATIO))
    return F.transform(random, lambda one: one["span"])


def ordinary_strings(text: Column) -> Column:
    """Long strings outside the known credentials, with their digits and signs, but for ``MIXED`` ones."""
    found = F.regexp_extract_all(F.regexp_replace(text, KNOWN, " "), F.lit(SAMPLED), F.lit(0))
    return F.filter(found, lambda string: ~string.rlike(MIXED))


def corpus_samples(scanned: DataFrame) -> DataFrame:
    """Labelled samples from scanned texts: values of known credentials, and ordinary strings."""
    value = F.when(F.col("span.kind") == 0, F.regexp_extract("span.value", ASSIGN, 2)).otherwise(F.col("span.value"))
    random = (scanned.select(F.explode("known").alias("span"))
              .select(value.alias("value"), F.lit(True).alias("is_random")))
    ordinary = scanned.select(F.explode("ordinary").alias("value"), F.lit(False).alias("is_random"))
    return random.unionByName(ordinary)


def scan(documents: DataFrame, samples: DataFrame | None = None) -> DataFrame:
    """(doc_id, spans): every document's secrets, by start and then kind.

    ``samples`` are (value, is_random) rows; by default they come from the
    documents themselves. Only ``doc_id`` and ``text`` are read. A null or empty
    text has no spans, and repeated rows each get their own result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = saved(documents.select("doc_id", known_spans(text).alias("known"),
                                     _spans(text, CANDIDATE, 3).alias("candidates"),
                                     ordinary_strings(text).alias("ordinary")), "secret-candidates")
    ratios = markov_ratios(corpus_samples(scanned) if samples is None else samples)
    random = _random_spans(F.col("candidates"), ratios)
    return scanned.select("doc_id", F.array_sort(F.concat("known", random)).alias("spans"))


def mask_secrets(documents: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """Documents with every secret in ``text`` replaced by ``mark``; other columns unchanged.

    Overlapping secrets get one mark. A null text stays null, and no row is dropped.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    ratios = markov_ratios(corpus_samples(saved(
        documents.select(known_spans(text).alias("known"), ordinary_strings(text).alias("ordinary")), "secret-samples")))
    random = _random_spans(_spans(text, CANDIDATE, 3), ratios)

    def cut(so_far: Column, span: Column) -> Column:
        before = F.substring(text, so_far["at"] + 1, span["start"] - so_far["at"])
        return (F.when(span["start"] >= so_far["at"],
                       F.struct(span["end"].alias("at"), F.concat(so_far["kept"], before, F.lit(mark)).alias("kept")))
                .otherwise(F.struct(F.greatest(so_far["at"], span["end"]).alias("at"), so_far["kept"].alias("kept"))))

    def rest(so_far: Column) -> Column:
        return F.concat(so_far["kept"], F.substring(text, so_far["at"] + 1, F.length(text)))
    spans = F.array_sort(F.concat(known_spans(text), random))
    masked = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("kept")), cut, rest)
    return documents.withColumn("text", F.when(F.size(spans) > 0, masked).otherwise(F.col("text")))


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts of each known shape, a digest of their spans, and all spans as text."""
    found = scan(read_table(spark, folder, "documents"))
    known = F.filter("spans", lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(_written(known), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
