"""Static range asymmetric numeral system for token ids, vectorised over interleaved lanes.

A coded run of ids holds one table of symbol frequencies and independent blocks.
Each block interleaves ``LANES`` coder states; its entry in the index (place in
the data, states, checksum of its ids) is a checkpoint at which decoding can start.
"""

from __future__ import annotations

import zlib

import numpy as np

LANES = 256
BLOCK_IDS = 1 << 18
TABLE_BITS = 20
LOWEST_STATE = 1 << 31
_WORD = np.uint64(32)
_BITS = np.uint64(TABLE_BITS)
_MASK = np.uint64((1 << TABLE_BITS) - 1)


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 2 ** TABLE_BITS, each at least 1."""
    spare = (1 << TABLE_BITS) - len(counts)
    scaled = 1 + counts * spare // counts.sum()
    scaled[np.argmax(scaled)] += (1 << TABLE_BITS) - scaled.sum()
    return scaled.astype(np.uint64)


def encode(ids: np.ndarray) -> bytes:
    """Code a non-empty run of a vocabulary's ids; it may hold up to half a million different ones."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    number = np.zeros(len(counts), np.int32)
    number[symbols] = np.arange(len(symbols))
    coded, counts = number[ids], counts[symbols]
    frequency = _frequencies(counts)
    first = np.cumsum(frequency) - frequency
    blocks = -(-len(ids) // BLOCK_IDS)
    per_block = -(-len(ids) // blocks)
    steps = -(-per_block // LANES)
    padded = np.full((blocks, steps * LANES), int(np.argmax(counts)), np.int32)
    checks = []
    for block in range(blocks):
        part = slice(block * per_block, min(len(ids), (block + 1) * per_block))
        padded[block, :part.stop - part.start] = coded[part]
        checks.append(zlib.crc32(ids[part].astype("<u4").tobytes()))
    grid = padded.reshape(blocks, steps, LANES).transpose(1, 0, 2).reshape(steps, -1)
    state = np.full(blocks * LANES, LOWEST_STATE, np.uint64)
    words, moved = np.zeros(grid.shape, np.uint32), np.zeros(grid.shape, bool)
    for step in range(steps - 1, -1, -1):
        f, low = frequency[grid[step]], first[grid[step]]
        full = state >= f << np.uint64(63 - TABLE_BITS)
        words[step], moved[step] = state, full
        state = np.where(full, state >> _WORD, state)
        whole = state // f
        state = (whole << _BITS) + (state - whole * f) + low
    streams = [words[:, at:at + LANES][moved[:, at:at + LANES]] for at in range(0, blocks * LANES, LANES)]
    head = np.array([len(ids), len(symbols), blocks, per_block], "<u8")
    return b"".join([head.tobytes(), symbols.astype("<u4").tobytes(), frequency.astype("<u4").tobytes(),
                     np.array(checks, "<u4").tobytes(), np.array([len(s) for s in streams], "<u4").tobytes(),
                     state.astype("<u8").tobytes(), *[s.astype("<u4").tobytes() for s in streams]])


def decode(data: bytes, blocks_from: int = 0, blocks_to: int | None = None) -> np.ndarray:
    """The ids of all blocks, or of some neighbouring ones; a damaged block raises ValueError."""
    size, n_symbols, blocks, per_block = (int(x) for x in np.frombuffer(data, "<u8", 4))
    at = 32

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(data, kind, count, at)
        at += part.nbytes
        return part
    symbols, frequency = take("<u4", n_symbols), take("<u4", n_symbols).astype(np.uint64)
    checks, lengths = take("<u4", blocks), take("<u4", blocks).astype(np.int64)
    state = take("<u8", blocks * LANES).reshape(blocks, LANES)
    stream = np.concatenate([np.frombuffer(data, "<u4", offset=at), np.zeros(1, "<u4")])
    chosen = range(blocks)[blocks_from:blocks_to]
    if not len(chosen):
        return np.zeros(0, np.uint32)
    state = state[chosen.start:chosen.stop].copy()
    next_word = (np.cumsum(lengths) - lengths)[chosen.start:chosen.stop]
    first = np.cumsum(frequency) - frequency
    symbol_at = np.repeat(np.arange(n_symbols, dtype=np.int32), frequency.astype(np.int64))
    steps = -(-per_block // LANES)
    out = np.empty((len(chosen), steps, LANES), np.uint32)
    for step in range(steps):
        slot = state & _MASK
        symbol = symbol_at[slot]
        out[:, step] = symbols[symbol]
        state = frequency[symbol] * (state >> _BITS) + slot - first[symbol]
        low = state < LOWEST_STATE
        place = np.cumsum(low, axis=1)
        word = stream[np.where(low, next_word[:, None] + place - 1, len(stream) - 1)]
        state = np.where(low, (state << _WORD) | word, state)
        next_word = next_word + place[:, -1]
    runs = []
    for ids, block in zip(out.reshape(len(chosen), -1), chosen):
        run = ids[:min(per_block, size - block * per_block)]
        if zlib.crc32(run.tobytes()) != checks[block]:
            raise ValueError(f"block {block} of the coded ids is damaged")
        runs.append(run)
    return np.concatenate(runs)
