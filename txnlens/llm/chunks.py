"""Word-level memo for tokenizers whose result never spans a cut between words.

Natural text repeats its words, so a task encodes each distinct word once and assembles a
document's ids from the memo.  The memo lives as long as one Python worker and starts again
once it is full.  Long words, such as whole sentences of a script without spaces, are encoded
and not remembered, so the memo's memory follows neither the size nor the language of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from weakref import WeakSet

import numpy as np
import pyarrow as pa

MAX_ENTRIES = 1_000_000
#: Characters of the longest word that is remembered.
LONGEST_WORD = 40

_memos: WeakSet[WordMemo] = WeakSet()


class WordMemo:
    """Maps a word to its ids, kept as little-endian unsigned 32-bit bytes."""

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], max_entries: int = MAX_ENTRIES):
        self._encode = encode
        self._max = max_entries
        self._ids: dict[str, bytes] = {}
        _memos.add(self)

    def ids(self, documents: list[list[str]]) -> list[np.ndarray]:
        """The ids of each document, given as its list of words."""
        words = set().union(*documents)
        new = list(words.difference(self._ids))
        if len(self._ids) + len(new) > self._max:
            self._ids.clear()
            new = list(words)
        self._ids.update(zip(new, self._encode(new), strict=True))
        known = self._ids.__getitem__
        found = [np.frombuffer(b"".join(map(known, d)), dtype="<u4") for d in documents]
        for word in [w for w in new if len(w) > LONGEST_WORD]:
            del self._ids[word]
        return found


def free_worker_memory() -> None:
    """Let go of what earlier operators left in this Python worker, which Spark hands on from one to the next."""
    for memo in _memos:
        memo._ids = {}
    pa.default_memory_pool().release_unused()


def slices(texts: list[str], max_chars: int = 1_000_000, max_texts: int = 2_000):
    """Ranges of ``texts`` of about ``max_chars`` characters and ``max_texts`` texts at most, so that
    neither long texts nor many short ones are worked on at once."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= max_chars or i + 1 - start == max_texts:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
