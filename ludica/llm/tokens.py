"""Token ids of whole texts, each distinct word being encoded once."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ludica.llm.text_batches import flat_bytes

# Distinct words remembered by one Python worker before it starts afresh.
REMEMBERED_WORDS = 500_000


class WordEncoder:
    """Encodes texts with a tokenizer that ignores white space and splits words from punctuation.

    For such a tokenizer the ids of a text are those of its words in a row.
    Words reach it as they are written: it looks for special tokens and composes
    characters before it ignores case.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._mark_ids = np.zeros(256, np.uint32)
        for mark in ".,":
            self._mark_ids[ord(mark)] = self._tokenizer.encode(mark, add_special_tokens=False).ids[0]
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._ids = np.zeros(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        coded = [piece.ids for piece in self._tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        flat = np.fromiter((i for ids in coded for i in ids), np.uint32, int(sizes.sum()))
        self._numbers.update(zip(words, range(len(self._numbers), len(self._numbers) + len(words))))
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])
        self._ids = np.concatenate([self._ids, flat])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, ``end_id`` after each text, and each text's bounds in them."""
        if len(self._numbers) > REMEMBERED_WORDS:
            self._forget()
        # A stop or comma after a plain letter is a token of its own.
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        stems, marks = self._cut_marks(words.flatten())
        coded = stems.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        unknown = [word for word in distinct if word not in self._numbers]
        if unknown:
            self._learn(unknown)
        number = np.fromiter(map(self._numbers.__getitem__, distinct), np.int64, len(distinct))
        of_word = number[coded.indices.to_numpy()] if len(distinct) else np.zeros(0, np.int64)
        sizes = self._ends[of_word + 1] - self._ends[of_word]
        whole = sizes + (marks > 0)
        in_text = np.asarray(words.value_lengths().to_numpy(zero_copy_only=False), np.int64)
        word_bounds = np.concatenate([[0], np.cumsum(in_text)])
        ids_before = np.concatenate([[0], np.cumsum(whole)])
        bounds = ids_before[word_bounds] + np.arange(len(texts) + 1)
        out = np.empty(int(bounds[-1]), np.uint32)
        out[bounds[1:] - 1] = end_id
        # Each word's ids start at their place among all ids, moved on by the end ids before it.
        place = ids_before[:-1] + np.repeat(np.arange(len(texts)), in_text)
        marked = np.flatnonzero(marks)
        out[place[marked] + sizes[marked]] = self._mark_ids[marks[marked]]
        within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        out[np.repeat(place, sizes) + within] = self._ids[np.repeat(self._ends[of_word], sizes) + within]
        return out, bounds

    def _cut_marks(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Words without a last stop or comma that follows an ASCII letter, and the byte cut off or 0."""
        data, bounds = flat_bytes(words)
        last = np.zeros(len(words), np.uint8)
        long = np.flatnonzero(np.diff(bounds) >= 2)
        ends = bounds[long + 1]
        letter = data[ends - 2] | 32
        cut = np.isin(data[ends - 1], (44, 46)) & (letter >= 97) & (letter <= 122)
        last[long[cut]] = data[ends[cut] - 1]
        return pc.if_else(pa.array(last > 0), pc.utf8_slice_codeunits(words, 0, -1), words), last


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, so that tasks share the words learnt."""
    return WordEncoder(path)
