"""Words of many texts at once, and CRC-32 checksums of all runs of them.

A word is a run of letters, digits and non-ASCII characters, with A-Z in lower case.  All work is
done on whole Arrow columns: a task handles about ``SLICE_BYTES`` of text at a time, so its memory
follows the longest single text and not the size of a batch.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once.
SLICE_BYTES = 1_000_000


def _word_bytes() -> np.ndarray:
    """Each byte's value within a word, or 0 where it ends one."""
    table = np.zeros(256, np.uint8)
    for first, last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
        table[first : last + 1] = np.arange(first, last + 1)
    table[0x41:0x5B] = np.arange(0x61, 0x7B)
    return table


WORD_BYTES = _word_bytes()


@dataclass
class Words:
    """Words of consecutive texts, joined by single spaces in ``data``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    texts: int

    def runs(self, count: int, skip: int = 0) -> np.ndarray:
        """First words of all runs of ``count`` words within one text, reaching ``skip`` words further."""
        reach = count + skip - 1
        if not reach:
            return np.arange(len(self.text))
        return np.flatnonzero(self.text[reach:] == self.text[: max(len(self.text) - reach, 0)])

    def per_text(self, first: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
        """Number of runs in each text, or the sum of their whole ``values``."""
        found = np.bincount(self.text[first], weights=values, minlength=self.texts)
        return np.rint(found).astype(np.int64)


def _read(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Words of the texts that lie between neighbouring ``bounds`` of ``data``."""
    values = WORD_BYTES[data]
    inside = values != 0
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    lengths = last - first
    ends = np.cumsum(lengths + 1) - 1
    joined = np.full(int(ends[-1]) if len(ends) else 0, ord(" "), np.uint8)
    kept = values[inside]
    joined[np.arange(len(kept)) + np.repeat(np.arange(len(first)), lengths)] = kept
    return Words(joined, ends - lengths, ends, np.searchsorted(bounds, first, side="right") - 1, len(bounds) - 1)


def read_words(texts: pa.Array) -> Iterator[Words]:
    """The words of a column, in slices that follow each other; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right")) - 1)
        end = min(end, len(texts))
        yield _read(data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start])
        start = end


# ------------------------------------------------------------------------------- checksums

#: Longest span that the position table covers; longer ones are folded block by block.
BLOCK = 512
ALL_ONES = np.uint32(0xFFFFFFFF)


def _position_table() -> np.ndarray:
    """What a byte adds to a checksum, by how many bytes lie from it to the end and its value.

    A checksum is linear in its message but for a constant: bytes contribute independently of each
    other, and every byte that follows moves a contribution on in the same way.  Row 0 stands for
    bytes behind the end, which add nothing.
    """
    last = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)
    rows = [np.zeros(256, np.uint32), last]
    while len(rows) <= BLOCK:
        rows.append(last[rows[-1] & 255] ^ (rows[-1] >> np.uint32(8)))
    return np.stack(rows)


POSITIONS = _position_table()
#: The running checksum after so many zero bytes: the constant of each length.
LENGTHS = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32) ^ ALL_ONES


def _folded(message: np.ndarray) -> int:
    """CRC-32 of a long message: a running checksum moves on by a block, then takes in the next."""
    head = len(message) % BLOCK
    blocks = message[head:].reshape(-1, BLOCK)
    state = LENGTHS[head] ^ np.bitwise_xor.reduce(POSITIONS[np.arange(head, 0, -1), message[:head]], initial=np.uint32(0))
    distance = np.arange(BLOCK, 0, -1)
    for start in range(0, len(blocks), 256):
        for added in np.bitwise_xor.reduce(POSITIONS[distance, blocks[start : start + 256]], axis=1):
            moved = POSITIONS[distance[:4], (state >> np.arange(0, 32, 8, dtype=np.uint32)) & 255]
            state = np.bitwise_xor.reduce(moved) ^ added
    return int(state ^ ALL_ONES)


def run_checksums(words: Words, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """First words and CRC-32 of all runs of 1, 2, ... ``longest`` words within one text.

    A run is its first word, with the space behind it, and the run of the remaining words, whose
    contributions are known already.  So each byte of the text is looked up once per run length.
    """
    starts, ends, rest = words.starts, words.ends, None
    for count in range(1, longest + 1):
        runs = len(starts) - count + 1
        if runs <= 0:
            return
        added = np.empty(runs, np.uint32)
        first = 0
        while first < runs:
            last = min(runs, max(first + 1, int(np.searchsorted(starts, starts[first] + SLICE_BYTES))))
            low, high = starts[first], starts[last] if last < len(starts) else len(words.data)
            sizes = np.diff(np.append(starts[first:last], high))
            cells = np.repeat((ends[first + count - 1 : last + count - 1] - low).astype(np.int32), sizes)
            cells -= np.arange(high - low, dtype=np.int32)
            np.minimum(cells, BLOCK, out=cells)
            cells <<= 8
            cells |= words.data[low:high]
            added[first:last] = np.bitwise_xor.reduceat(POSITIONS.ravel()[cells], starts[first:last] - low)
            first = last
        rest = added if rest is None else added ^ rest[1:]
        lengths = ends[count - 1 :] - starts[:runs]
        found = rest ^ LENGTHS[np.minimum(lengths, BLOCK)] ^ ALL_ONES
        kept = words.runs(count)
        for i in kept[lengths[kept] > BLOCK]:
            found[i] = _folded(words.data[starts[i] : ends[i + count - 1]])
        yield kept, found[kept]
