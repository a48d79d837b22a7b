"""Exact token counts at every prefix of a text, by dynamic programming.

The last token of a prefix is the one token ending there that may follow the
last token of the prefix before it, and the prefix's count is one more than that
shorter prefix's. So one pass over a text yields the counts of all its prefixes.
They are stored as steps: what each character adds to the count, which is less
than nothing where a character completes a longer token. Cutting a text to a
budget, or counting part of it, then needs no tokenizer.

Texts are cut where no token and no split rule reaches across, and every distinct
piece is worked out once.
The tokenizer must be a byte-level BPE with the usual split into contractions,
letters, digits, signs and white space.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ludica.llm.saved import saved
from ludica.llm.text_batches import flat_bytes, is_space, text_chunks
from ludica.sources.tables import read_table

# Distinct pieces of text remembered by one Python worker before it starts afresh.
REMEMBERED_PIECES = 1_000_000
# White space as the tokenizer's split rule sees it.
SPACES = re.compile(r"[\t-\r \u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
# A word of letters up to U+024F, with or without the space before it.
LETTERS = re.compile(rb" ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf]|[\xc4-\xc8][\x80-\xbf])+")
# Contractions of two letters, which are split otherwise while the second letter is missing.
LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, steps array<smallint>"


class PrefixCounter:
    """Token counts of all prefixes of texts, for one tokenizer file."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers
        tokenizer = Tokenizer.from_file(path)
        self._split, self._merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
        special = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
        self._special = re.compile("|".join(re.escape(s) for s in sorted(special, key=len, reverse=True)) or r"(?!)")
        self._vocabulary = tokenizer.get_vocab(with_added_tokens=False).keys() - special
        # Lengths of the longer tokens by the two bytes that they end in, longest first; then one byte, which always is a token.
        lengths = defaultdict(set)
        for token in self._vocabulary:
            if len(token) > 1:
                lengths[token[-2:]].add(len(token))
        self._lengths = {tail: (*sorted(found, reverse=True), 1) for tail, found in lengths.items()}
        # The character that the tokenizer writes for each byte of one- and two-byte letters.
        low = "".join(map(chr, range(0x800)))
        self._written = dict(zip(low.encode(), pre_tokenizers.ByteLevel(False, use_regex=False).pre_tokenize_str(low)[0][0]))
        self._signs = np.zeros(256, bool)
        self._signs[list(set(string.punctuation.encode()) - set("".join(special).encode()))] = True
        self._forget()

    def _forget(self) -> None:
        self._fits: dict[tuple[str, str], bool] = {}
        self._word, self._counts, self._last = "", [0], [""]
        self._numbers: dict[bytes, int] = {}
        self._steps = np.zeros(0, np.int16)
        self._ends = np.zeros(1, np.int64)

    def _follows(self, before: str, token: str) -> bool:
        """Whether the tokenizer leaves the two tokens as they are when they meet."""
        fits = [t.value for t in self._merge(before + token)] == [t for t in (before, token) if t]
        self._fits[before, token] = fits
        return fits

    def _word_counts(self, word: str) -> list[int]:
        """Counts after 0, 1, ... bytes of a word that is merged as a whole; each character stands for a byte.

        What the word shares with the start of the one before it is kept.
        """
        counts, last, fits, vocabulary = self._counts, self._last, self._fits, self._vocabulary
        shared, most = 0, min(len(word), len(self._word))
        while shared < most and word[shared] == self._word[shared]:
            shared += 1
        del counts[shared + 1:], last[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            for length in self._lengths.get(word[end - 2:end], (1,)) if end > 1 else (1,):
                start = end - length
                if start < 0:
                    continue
                token = word[start:end]
                if token in vocabulary:
                    known = fits.get((last[start], token))
                    if known or known is None and self._follows(last[start], token):
                        break
            counts.append(counts[start] + 1)
            last.append(token)
        self._word = word
        return counts

    def _plain_counts(self, text: str) -> np.ndarray:
        """Counts after 0, 1, ... characters of a text that holds no special token."""
        counts, before = np.zeros(len(text) + 1, np.int64), 0
        total_at = {0: 0}
        for word, (start, end) in self._split(text):
            inner = np.array(self._word_counts(word))
            counts[start + 1:end + 1] = before + inner[_char_ends(text[start:end])]
            if text[start:end] in LONG_CONTRACTIONS:
                counts[start + 2] = before + 2
            before += int(inner[-1])
            total_at[end] = before
        # A prefix that ends in white space holds all of it as one word.
        for space in SPACES.finditer(text):
            if len(space[0]) > 1:
                inner = np.array(self._word_counts("".join(word for word, _ in self._split(space[0]))))
                counts[space.start() + 1:space.end() + 1] = total_at[space.start()] + inner[_char_ends(space[0])]
        return counts

    def counts(self, text: str) -> np.ndarray:
        """Tokens of the first 0, 1, ... characters of a text."""
        counts, start, before = np.zeros(len(text) + 1, np.int64), 0, 0
        for special in self._special.finditer(text):
            # Until its last character a special token is ordinary text.
            inner = self._plain_counts(text[start:special.end() - 1])
            counts[start:special.end()] = before + inner
            before += int(inner[special.start() - start]) + 1
            start = special.end()
        counts[start:] = before + self._plain_counts(text[start:])
        return counts

    def _learn(self, pieces: list[bytes]) -> None:
        found, sizes = array("h"), []
        for piece in pieces:
            if LETTERS.fullmatch(piece):
                counts = self._word_counts(piece.decode("latin-1").translate(self._written))
                if not piece.isascii():
                    counts = [c for c, byte in zip(counts, piece + b" ") if byte & 0xC0 != 0x80]
                found.extend(map(sub, counts[1:], counts))
                sizes.append(len(counts) - 1)
            else:
                steps = np.diff(self.counts(piece.decode()))
                found.extend(steps.tolist())
                sizes.append(len(steps))
        self._numbers.update(zip(pieces, range(len(self._numbers), len(self._numbers) + len(pieces))))
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes, dtype=np.int64)])
        self._steps = np.concatenate([self._steps, np.frombuffer(found, np.int16)])

    def steps(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """What each character of all texts in a row adds to its text's count, and each text's bounds in that."""
        if len(self._numbers) > REMEMBERED_PIECES:
            self._forget()
        data, bounds = flat_bytes(texts)
        cuts = _cuts(data, bounds, self._signs)
        pieces = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        unknown = sorted(piece for piece in distinct if piece not in self._numbers)
        if unknown:
            self._learn(unknown)
        numbers = np.fromiter((self._numbers[piece] for piece in distinct), np.int64, len(distinct))
        numbers = numbers[pieces.indices.to_numpy()] if len(distinct) else numbers
        sizes = self._ends[numbers + 1] - self._ends[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        places = np.arange(ends[-1]) + np.repeat(self._ends[numbers] - ends[:-1], sizes)
        return self._steps[places], ends[np.searchsorted(cuts, bounds)]


def _char_ends(text: str) -> np.ndarray:
    """Where each character ends among the text's bytes."""
    return np.cumsum([len(c.encode()) for c in text])


def _cuts(data: np.ndarray, bounds: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Bounds of texts, and places where no word of the tokenizer reaches across, whatever follows.

    The latter are single ASCII white space between bytes of characters that surely
    are none, and signs after letters up to U+024F.
    """
    # Lead bytes of two-byte letters; the first of them, 0xC2, also begins white space.
    lead = (data >= 0xC3) & (data <= 0xDF)
    visible = (data > 32) & (data < 127)
    ends = visible.copy()
    ends[1:] |= lead[:-1]
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    letter[1:] |= lead[:-1] & (data[:-1] <= 0xC8) & ~((data[:-1] == 0xC3) & ((data[1:] == 0x97) | (data[1:] == 0xB7)))
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = letter[:-1] & signs[data[1:]]
    single = is_space(data[1:-1]) & ends[:-2] & (visible | lead)[2:]
    cut[1:-2] |= single
    # Only a plain space belongs to the word after it.
    cut[2:-1] |= single & (data[1:-1] != 32)
    cut[bounds] = True
    return np.flatnonzero(cut)


@lru_cache(maxsize=1)
def _counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def prefix_counts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, steps): the token count of every text and of all its prefixes.

    ``steps`` has one number a character; the first k of them add up to the
    tokens of the first k characters. A special token's name inside a text is
    that token. Null and empty texts have no tokens and no steps; repeated rows
    and rows without an id each appear; an empty table gives no rows. Only
    ``doc_id`` and ``text`` are read. The tokenizer file must be readable on
    every worker.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_path)
        for batch in text_chunks(batches):
            steps, bounds = counter.steps(batch.column("text"))
            totals = np.concatenate([[0], np.cumsum(steps, dtype=np.int64)])
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), sizes, pa.array(totals[bounds[1:]] - totals[bounds[:-1]]),
                pa.ListArray.from_arrays(bounds.astype(np.int32), steps)], names=["doc_id", "n_bytes", "n_tokens", "steps"])
    return documents.select("doc_id", "text").mapInArrow(count, COUNT_SCHEMA)


def tokens_in_prefix(steps: Column | str, characters: Column | int) -> Column:
    """Tokens of the first ``characters`` characters, from stored steps."""
    size = characters if isinstance(characters, Column) else F.lit(characters)
    return F.aggregate(F.slice(steps, F.lit(1), size), F.lit(0).cast("long"), lambda total, step: total + step)


def longest_prefix(steps: Column | str, budget: Column | int) -> Column:
    """The most characters that a text can keep within ``budget`` tokens, from stored steps."""
    budget = budget if isinstance(budget, Column) else F.lit(budget)

    def longer(seen: Column, step: Column) -> Column:
        place, tokens = seen["place"] + 1, seen["tokens"] + step
        return F.struct(place.alias("place"), tokens.alias("tokens"),
                        F.when(tokens <= budget, place).otherwise(seen["best"]).alias("best"))
    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("place"), zero.alias("tokens"), zero.alias("best"))
    return F.aggregate(steps, start, longer, lambda seen: seen["best"])


def token_count_report(spark: SparkSession, folder: str, tokenizer_path: str | None = None,
                       limit: int = 512) -> DataFrame:
    """Store the counts of all prefixes and list each document's tokens and whether they exceed ``limit``."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    stored = saved(prefix_counts(read_table(spark, folder, "documents"), tokenizer_path), "prefix-counts")
    return stored.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
