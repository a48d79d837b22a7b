"""Character and word counts of every line in a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ludica.llm.text_batches import flat_bytes, is_space, run_bounds, sums_between

SYMBOLS = b"#*$%&|<>"
STOPS = b".,;:?"
LINE_ENDS = b'.!?:;"\')'


@dataclass
class Lines:
    """Lines of some texts in a row; ``text_bounds`` has each text's first line and the end.

    A text has one line more than it has newlines, so an empty text has one empty line.
    """

    text_bounds: np.ndarray
    size: np.ndarray
    words: np.ndarray
    counts: dict[str, np.ndarray]


def _among(data: np.ndarray, characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table[data]


def read_lines(texts: pa.Array) -> Lines:
    data, bounds = flat_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    text_bounds = np.searchsorted(breaks, bounds) + np.arange(len(bounds))
    # Every line ends at a newline, which counts as white space, or at its text's end.
    line_ends = np.empty(int(text_bounds[-1]), np.int64)
    last = np.zeros(len(line_ends), bool)
    last[text_bounds[1:] - 1] = True
    line_ends[last], line_ends[~last] = bounds[1:], breaks + 1
    edges = np.concatenate([[0], line_ends])
    inside = ~is_space(data)
    starts, ends = run_bounds(inside, bounds)
    word_edges = np.searchsorted(starts, edges)
    capital = (data >= 65) & (data <= 90)
    letters = capital | ((data >= 97) & (data <= 122)) | (data >= 128)
    # Words that equal the one before, by length and two sums over their bytes.
    sums = [np.concatenate([[0], np.cumsum(v, dtype=np.int64)]) for v in (data, np.square(data, dtype=np.int64))]
    shape = [ends - starts, *[s[ends] - s[starts] for s in sums]]
    repeated = np.zeros(len(starts), bool)
    repeated[1:] = np.logical_and.reduce([s[1:] == s[:-1] for s in shape])
    counts = {name: sums_between(mask, edges) for name, mask in {
        "letters": letters, "capitals": capital, "digits": (data >= 48) & (data <= 57),
        "symbols": _among(data, SYMBOLS), "bars": data == 124, "cries": data == 33,
        "stops": _among(data, STOPS), "characters": inside}.items()}
    counts["repeated"] = sums_between(repeated, word_edges)
    words = np.diff(word_edges)
    finished = np.zeros(len(words), np.int64)
    filled = words > 0
    finished[filled] = _among(data[ends[word_edges[1:][filled] - 1] - 1], LINE_ENDS)
    counts["finished"] = finished
    return Lines(text_bounds, np.diff(edges), words, counts)
