"""Byte-level BPE encoding and decoding with a pair occurrence index.

All distinct words of a batch lie in one symbol list.  An index maps each mergeable pair to
every position where it occurs; the smallest rank that still has positions is applied to all
of them at once, and the lists of the pairs that appear around each merge are extended.  A
word's own smallest rank is never below the smallest rank overall, so each word gets exactly
the merges it would get alone.

Null texts count as empty.  An empty text has no ids and decodes to the empty text.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from txnlens.llm.chunks import WordMemo, slices

#: The pre-tokenizer's published split pattern.
PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space that the next word does not take with it.
LOOSE_SPACE = regex.compile(r" (?:\s|\Z)")
#: Characters whose new words share one pair index.
CHARS_AT_ONCE = 12_000_000
WORD_START = regex.compile(r"(?= \S)")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, as letter -> byte."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {chr(b if b in printable else next(others)): b for b in range(256)}


class PairIndexBpe:
    """Encoder and decoder for a ``tokenizers`` JSON file holding a byte-level BPE model."""

    def __init__(self, definition: dict):
        vocab = definition["model"]["vocab"]
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        self.byte_id = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_id[byte] = vocab[letter]
        self.rules = []
        self.rank = {}
        for rank, pair in enumerate(definition["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, merged = vocab[left], vocab[right], vocab[left + right]
            self.rules.append((a, b, merged))
            self.rank[a << 20 | b] = rank
        self.byte_id[0xFF] = -1  # never part of UTF-8, so it can stand between words
        self.pairs = np.array(sorted(self.rank), np.int64)
        self.pair_ranks = np.array([self.rank[p] for p in self.pairs.tolist()], np.int64)
        size = 1 + max([*vocab.values(), *self.special.values()])
        self.id_bytes = [b""] * size
        for token, i in vocab.items():
            self.id_bytes[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.id_bytes[i] = token.encode()
        self._split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._memo = WordMemo(self._encode_words)

    def _index(self, positions: dict[int, list[np.ndarray]], active: list[int], where: np.ndarray, pairs: np.ndarray) -> None:
        """Add positions of the pairs that have a rank to the index, and new ranks to the heap."""
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        known = self.pairs[at] == pairs
        ranks, where = self.pair_ranks[at[known]], where[known]
        if len(ranks) > 1:
            order = np.argsort(ranks, kind="stable")
            ranks, where = ranks[order], where[order]
        cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(ranks)]
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            if start < end:
                rank = int(ranks[start])
                if rank not in positions:
                    positions[rank] = []
                    heappush(active, rank)
                positions[rank].append(where[start:end])

    def _merge_all(self, pretokens: list[str]) -> list[bytes]:
        """Ids of each pre-token; position lists are worked off in ascending rank."""
        symbols = self.byte_id[np.frombuffer(b"\xff" + b"".join(t.encode() + b"\xff" for t in pretokens), np.uint8)]
        before = np.arange(-1, len(symbols) - 1)
        after = np.arange(1, len(symbols) + 1)
        positions: dict[int, list[np.ndarray]] = {}
        active: list[int] = []
        self._index(positions, active, np.arange(len(symbols) - 1), symbols[:-1] << 20 | symbols[1:])
        while active:
            rank = heappop(active)
            left, right, merged = self.rules[rank]
            at = np.unique(np.concatenate(positions.pop(rank)))
            follower = after[at]
            valid = (symbols[at] == left) & (symbols[follower] == right)  # else an earlier merge took one
            if left == right:  # in a run such as aaa the leftmost pair wins
                taken = -1
                for i in np.flatnonzero(valid).tolist():
                    valid[i] = at[i] != taken
                    taken = follower[i] if valid[i] else taken
            at, follower = at[valid], follower[valid]
            symbols[at], symbols[follower] = merged, -2
            beyond = after[follower]
            after[at], before[beyond] = beyond, at
            ahead = before[at]
            pairs = np.concatenate((symbols[ahead] << 20 | merged, merged << 20 | symbols[beyond]))
            self._index(positions, active, np.concatenate((ahead, at)), pairs)
        ids = symbols[symbols != -2]
        ends = np.flatnonzero(ids == -1)
        flat = ids.astype("<u4").tobytes()
        return [flat[4 * s + 4 : 4 * e] for s, e in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        split = [PRETOKEN.findall(w) for w in words]
        distinct = list({t for tokens in split for t in tokens})
        ids = dict(zip(distinct, self._merge_all(distinct), strict=True))
        return [b"".join(map(ids.__getitem__, tokens)) for tokens in split]

    def _words(self, text: str) -> list[str]:
        """Cut before each space that belongs to the word after it; no pre-token spans such a cut."""
        if LOOSE_SPACE.search(text):
            return WORD_START.split(text)
        first, *rest = text.split(" ")
        return [first, *[" " + w for w in rest]]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        plain = [not any(s in t for s in self.special) for t in texts]
        encoded = iter(self._memo.ids([self._words(t) for t, p in zip(texts, plain, strict=True) if p]))
        return [next(encoded) if p else self._encode_with_special(t) for t, p in zip(texts, plain, strict=True)]

    def _encode_with_special(self, text: str) -> np.ndarray:
        parts = self._split_special.split(text)
        found = [np.array([self.special[p]], "<u4").tobytes() if p in self.special else self._encode_words([p])[0] for p in parts]
        return np.frombuffer(b"".join(found), dtype="<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, special tokens included; invalid UTF-8 becomes U+FFFD."""
        return b"".join(map(self.id_bytes.__getitem__, ids.tolist())).decode("utf-8", errors="replace")


@lru_cache(maxsize=2)
def load(definition: str) -> PairIndexBpe:
    """One encoder per Python worker, so its word memo serves all tasks that run there."""
    return PairIndexBpe(json.loads(definition))


def encode_documents(docs: DataFrame, definition: str, *, keep_ids: bool = True) -> DataFrame:
    """Encode and decode the whole ``text`` of every document.

    ``definition`` is the content of the tokenizer's JSON file.  Returns doc_id, n_tokens,
    ids (array of int, left out unless ``keep_ids``), ids_sha256 (of the ids as little-endian
    unsigned 32-bit integers) and decoded_sha256 (of the decoded text in UTF-8).  Works
    inside the scan's own partitions; nothing is shuffled.
    """
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + (", ids array<int>" if keep_ids else "")

    def run(batches):
        bpe = load(definition)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, end in slices(texts, CHARS_AT_ONCE):
                ids = bpe.encode(texts[start:end])
                columns = [
                    batch.column(0).slice(start, end - start),
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([hashlib.sha256(i.tobytes()).hexdigest() for i in ids], pa.string()),
                    pa.array([hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in ids], pa.string()),
                ]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if keep_ids:
                    columns.append(pa.array([i.astype(np.int32) for i in ids], pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(run, schema)
