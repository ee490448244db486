"""Pack tokenized documents into fixed windows: best fit, longest piece first.

Documents are tokenized where they are read; only the pieces' lengths travel.  A document
longer than a window is first cut into full windows.  Pieces are dealt evenly into groups of
a bounded size, and in each group every piece, longest first, goes to the open window with
the least room that still holds it.  A segment tree over room sizes finds that window.

A null text counts as empty; every document ends with the end marker, so each has a piece.
"""

from __future__ import annotations

import re
import struct
import zlib
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnlens.llm.bpe import byte_letters
from txnlens.llm.chunks import WordMemo, slices
from txnlens.runtime import bound_arrow_batches, new_run_dir, stage

WINDOW = 2048
END_ID = 1
#: Neighbouring signs.
SIGNS = re.compile(r"[^\w\s][^\w\s]")
#: Pieces packed together in one task; some tens of megabytes there.
PIECES_PER_GROUP = 20_000


class RoomTree:
    """Open windows by the room they have left, with a segment tree over the room sizes."""

    def __init__(self, capacity: int):
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        if room:
            self.windows[room].append(window)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``length``."""
        node = length + self.size
        if not self.count[node]:
            while node & 1 or not self.count[node + 1]:  # climb until a right sibling has a window
                node >>= 1
                if node <= 1:
                    return None
            node += 1
            while node < self.size:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.size
        self._add(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int = WINDOW) -> tuple[list[int], list[int]]:
    """Window number and offset of each piece; ``lengths`` must be in descending order."""
    tree = RoomTree(capacity)
    windows, offsets, opened = [], [], 0
    for length in lengths:
        found = tree.take(length)
        window, room = found if found else (opened, capacity)
        opened += found is None
        windows.append(window)
        offsets.append(capacity - room)
        tree.put(window, room - length)
    return windows, offsets


@lru_cache(maxsize=2)
def _word_ids(definition: str) -> WordMemo:
    """Ids by word.  The tokenizer treats white space as a break, so words are independent."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    model = tokenizer.model  # lower-case letters are one word to the tokenizer, so its model takes them directly
    letters = {byte: letter for letter, byte in byte_letters().items()}
    packed = [struct.pack("<I", i) for i in range(tokenizer.get_vocab_size())]

    def encode(words: list[str]) -> list[bytes]:
        ids = {}
        for word in words:
            if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
                spelled = word if word.isascii() else "".join(map(letters.__getitem__, word.encode()))
                ids[word] = b"".join([packed[t.id] for t in model.tokenize(spelled)])
        others = [w for w in words if w not in ids]
        found = tokenizer.encode_batch_fast(others, add_special_tokens=False)
        ids.update(zip(others, (struct.pack(f"<{len(e)}I", *e.ids) for e in found), strict=True))
        return [ids[w] for w in words]

    return WordMemo(encode, max_entries=1_500_000)


def _words(text: str) -> list[str]:
    """Stretches of ``text`` that the tokenizer encodes independently.

    It lowers letters one by one after composing them, which differs from ``lower`` at the end of
    Greek words and for a dotted capital I.  It parts a sign from letters and digits, but not from
    other signs.
    """
    dotted = "İ" in text or "\u0307" in text
    text = text if dotted or "Σ" in text else text.lower()
    if "_" not in text and not dotted and not SIGNS.search(text):
        text = text.replace(".", " .").replace(",", " ,")
    return text.replace("\n", " ").split(" ")


def tokenize(texts: list[str], definition: str) -> list[np.ndarray]:
    """Ids of each text, without special tokens."""
    return _word_ids(definition).ids(list(map(_words, texts)))


def cut_documents(docs: DataFrame, definition: str, window: int = WINDOW) -> DataFrame:
    """Pieces of at most ``window`` ids: doc_id, start, length, ids_crc32, doc_tokens."""
    bound_arrow_batches(docs.sparkSession)
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for first, last in slices(texts):
                source, starts, lengths, sums, totals = [], [], [], [], []
                for i, ids in enumerate(tokenize(texts[first:last], definition), first):
                    ids = np.append(ids, np.array([END_ID], "<u4"))
                    for start in range(0, len(ids), window):
                        piece = ids[start : start + window]
                        source.append(i)
                        starts.append(start)
                        lengths.append(len(piece))
                        sums.append(zlib.crc32(piece.tobytes()))
                        totals.append(len(ids))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(source, pa.int64())), *[pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals)]],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"],
                )

    return rows.mapInArrow(run, f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def pack_documents(docs: DataFrame, definition: str, window: int = WINDOW) -> DataFrame:
    """Place every piece of every document: the columns of ``cut_documents`` plus
    sequence_id and offset.  A sequence's pieces fill it from offset 0 without gaps.

    ``definition`` is the content of a ``tokenizers`` JSON file.
    """
    spark = docs.sparkSession
    pieces = stage(cut_documents(docs, definition, window), f"{new_run_dir(spark, 'packing')}/pieces")
    groups = max(1, -(-pieces.count() // PIECES_PER_GROUP))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        windows, offsets = best_fit_decreasing(group["length"].to_pylist(), window)
        sequences = np.array(windows, np.int64) + (group["group"][0].as_py() << 32)
        return group.drop_columns("group").append_column("sequence_id", pa.array(sequences)).append_column("offset", pa.array(offsets, pa.int64()))

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return dealt.groupBy("group").applyInArrow(pack, f"{fields}, sequence_id bigint, offset bigint")
