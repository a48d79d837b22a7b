"""Quality rules applied line by line: bad lines go first, then documents that lost too much."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from ludica.llm.lines import SYMBOLS, Lines, read_lines
from ludica.llm.text_batches import flat_bytes, is_space, sums_between, text_chunks
from ludica.sources.tables import read_table

# Phrases of lines that belong to a page or a licence, not to its text.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "enable javascript", "licensed under",
    "log in to", "privacy policy", "released under the", "sign up for", "subscribe to", "terms of service",
    "terms of use",
)
# A longer line is a paragraph that only mentions such a phrase.
MOST_BOILERPLATE_WORDS = 30
# Stops of scripts beyond ASCII.
WIDE_STOPS = "[\u060c\u061b\u061f\u06d4\u0964\u0589\u1362\u2026\u3001\u3002\uff01\uff0c\uff0e\uff1a\uff1b\uff1f]"
FEWEST_WORDS = 50
# Percentages of a document's words.
MOST_REPEATED_WORDS = 50
MOST_REMOVED_WORDS = 40

_REPORT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean")


def failing_lines(lines: Lines, texts: pa.Array) -> np.ndarray:
    """Lines with words that break a rule.

    - punctuation: twenty words or more without any stop, or more than one
      exclamation mark in two words;
    - navigation: a bar between every three words or fewer, or more than one
      character in ten a symbol;
    - boilerplate: a phrase of ``BOILERPLATE`` in a line of thirty words or fewer;
    - more than half of the words repeat the word before.
    """
    counts, words = lines.counts, lines.words
    unstopped = (words >= 20) & (counts["stops"] + counts["cries"] + (counts["finished"] > 0) == 0)
    crying = (words >= 4) & (2 * counts["cries"] > words)
    barred = (words >= 4) & (3 * counts["bars"] >= words - 1)
    marked = 10 * counts["symbols"] > counts["characters"]
    stuck = (words >= 4) & (2 * counts["repeated"] > words)
    split = pc.split_pattern(pc.fill_null(texts, ""), "\n").flatten()
    phrase = pc.match_substring_regex(split, "|".join(BOILERPLATE), ignore_case=True).to_numpy(zero_copy_only=False)
    long = np.flatnonzero(unstopped)
    unstopped[long] = ~pc.match_substring_regex(split.take(pa.array(long)), WIDE_STOPS).to_numpy(zero_copy_only=False)
    return (words > 0) & (unstopped | crying | barred | marked | stuck | (phrase & (words <= MOST_BOILERPLATE_WORDS)))


def _later_copies(groups: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """True for rows whose code already stands earlier in their group."""
    keys = groups * (int(codes.max(initial=0)) + 1) + codes
    later = np.ones(len(keys), bool)
    later[np.unique(keys, return_index=True)[1]] = False
    return later


def repeated_window_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(words of each text, those in a three-word window that its text holds twice or more)."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = split.flatten()
    filled = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    text = np.repeat(np.arange(len(texts)), np.asarray(split.value_lengths()))[filled]
    codes = flat.dictionary_encode().indices.to_numpy()[filled].astype(np.int64)
    words = np.bincount(text, minlength=len(texts))
    if len(codes) < 3:
        return words, np.zeros(len(texts), np.int64)

    def number(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.unique(left * (int(right.max()) + 1) + right, return_inverse=True)[1]
    window = number(number(codes[:-2], codes[1:-1]), codes[2:])
    at = np.flatnonzero(text[:-2] == text[2:])
    _, same, counts = np.unique(text[at] * (int(window.max()) + 1) + window[at], return_inverse=True, return_counts=True)
    twice = at[counts[same] > 1]
    covered = np.zeros(len(codes), bool)
    for word in range(3):
        covered[twice + word] = True
    return words, np.bincount(text[covered], minlength=len(texts))


def judge_texts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Counts of every text, whether it fails the basic limits, and whether it is kept."""
    lines = read_lines(texts)
    data, bounds = flat_bytes(texts)
    # Continuation bytes of UTF-8 do not start a character.
    word_chars = sums_between(~is_space(data) & (data & 0xC0 != 0x80), bounds)
    n_words, n_repeat = repeated_window_words(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(lines.text_bounds))
    filled = lines.words > 0
    codes = pc.split_pattern(pc.fill_null(texts, ""), "\n").flatten().dictionary_encode().indices.to_numpy()
    copies = _later_copies(text[filled], codes[filled].astype(np.int64))
    removed = np.where(failing_lines(lines, texts), lines.words, 0)
    base_failed = (n_words < FEWEST_WORDS) | (100 * n_repeat > MOST_REPEATED_WORDS * n_words)
    lost = 100 * sums_between(removed, lines.text_bounds) > MOST_REMOVED_WORDS * n_words
    return {"n_words": n_words, "word_chars": word_chars,
            "n_symbols": sums_between(np.isin(data, list(SYMBOLS)), bounds),
            "n_dup_lines": np.bincount(text[filled][copies], minlength=len(texts)), "n_repeat_words": n_repeat,
            "base_failed": base_failed, "kept": ~base_failed & ~lost}


def judge_documents(documents: DataFrame) -> DataFrame:
    """One row of counts and verdicts per document.

    A null or empty text has no words and fails. Whole texts are read; only
    ``doc_id`` and ``text`` matter, and repeated rows are judged alike.
    """
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            found = judge_texts(chunk.column("text"))
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), *map(pa.array, found.values())],
                                             names=["doc_id", *found])
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(judge, _REPORT)


def clean_lines(documents: DataFrame) -> DataFrame:
    """Kept documents without their failing lines; other columns unchanged."""
    columns = documents.columns

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            texts = chunk.column("text")
            bad, bounds = failing_lines(read_lines(texts), texts), read_lines(texts).text_bounds
            split = pc.split_pattern(pc.fill_null(texts, ""), "\n").to_pylist()
            whole = ["\n".join(line for line, out in zip(lines, bad[at:]) if not out)
                     for lines, at in zip(split, bounds)]
            cleaned = chunk.set_column(columns.index("text"), "text", pa.array(whole, pa.string()))
            yield cleaned.filter(pa.array(judge_texts(texts)["kept"]))
    return documents.mapInArrow(clean, documents.schema)


def line_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of the line rules for every document."""
    return judge_documents(read_table(spark, folder, "documents"))
