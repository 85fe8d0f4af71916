"""Length-limited canonical Huffman codes over integer ids, with block encoding and decoding.

A code is defined by the code lengths alone. Encoded blocks carry the bit offset of every
``STRIDE``-th id, so a decoder can enter a block at any checkpoint; ``decode`` enters at all of them
and advances them together, one table lookup for each id.
"""

from __future__ import annotations

import numpy as np

STRIDE = 512


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Optimal code length of each symbol under ``max_bits`` (package-merge); 0 where the count is 0."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols do not fit codes of {max_bits} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    row, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(max_bits - 1):
        pairs = row[: len(row) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate((leaves, pairs))
        sort = np.argsort(both, kind="stable")
        row = both[sort]
        is_leaf.append(sort < len(leaves))
    take = 2 * len(leaves) - 2
    for leaf in reversed(is_leaf):
        chosen = int(leaf[:take].sum())
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


class Code:
    """Canonical code: symbols in order of (length, value) get consecutive codes."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.bits = max(1, int(self.lengths.max(initial=0)))
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(self.lengths[symbols], kind="stable")]
        width = 1 << (self.bits - self.lengths[symbols])
        first = np.cumsum(width) - width
        self.codes = np.zeros(len(lengths), np.int64)
        self.codes[symbols] = first >> (self.bits - self.lengths[symbols])
        table = np.repeat(symbols, width)
        self.symbol_of = np.zeros(1 << self.bits, np.int64)
        self.symbol_of[: len(table)] = table

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Payload of the block and the bit offset of every ``STRIDE``-th id."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        lengths, codes = self.lengths[ids], self.codes[ids]
        stops = np.cumsum(lengths)
        starts = stops - lengths
        # A code of at most 32 bits covers its first 32-bit word and perhaps the next one.
        word, room = starts >> 5, 64 - (starts & 31) - lengths
        placed = codes << room
        out = np.zeros((int(stops[-1]) >> 5) + 2, np.int64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] += np.add.reduceat(placed >> 32 & 0xFFFFFFFF, first)
        out[word[first] + 1] += np.add.reduceat(placed & 0xFFFFFFFF, first)
        return out.astype(">u4").tobytes()[: (int(stops[-1]) + 7) // 8], starts[::STRIDE]

    def decode(self, payload: bytes, count: int, offsets: np.ndarray) -> np.ndarray:
        """The ``count`` ids of a block."""
        raw = np.frombuffer(payload + bytes(8), np.uint8).astype(np.int64)
        window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]
        at, last = np.array(offsets, np.int64), len(payload) + 4
        out = np.empty((STRIDE, len(at)), np.int64)
        shift, mask = 32 - self.bits, (1 << self.bits) - 1
        for step in range(min(STRIDE, count)):
            code = window[np.minimum(at >> 3, last)] >> (shift - (at & 7)) & mask
            out[step] = symbols = self.symbol_of[code]
            at += self.lengths[symbols]
        # Lanes other than the last are full, so the ids in order are the lanes one after another.
        return out.T.reshape(-1)[:count]
