"""Language identification by cross-parsing against one reference text per language.

A text is parsed against a language's reference text: each phrase is the longest match of
what lies ahead anywhere in the reference.  Text of the same language needs few, long
phrases; the language with the fewest phrases per letter, weighted by the bits that address
its reference text, wins.  The matches come from the suffix automaton of the reference text,
stored as a dense table that numpy steps through for many stretches of text at once.

Only letters and word breaks count, in lower case.  A null text, or one without a letter,
is ``und`` with score 0.  Long texts are parsed whole, in stretches that start a new phrase.
"""

from __future__ import annotations

import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.llm.chunks import slices

UNKNOWN = "und"
#: Bounds of the training sample: documents read, and letters kept, for each language.
DOCUMENTS_PER_LANGUAGE = 200
LETTERS_PER_LANGUAGE = 40_000
#: Letters parsed between two forced phrase starts.
STRETCH = 256


def reference_texts(labelled: DataFrame) -> dict[str, str]:
    """A bounded reference text for each language of ``labelled`` (text, lang).

    Takes different texts in the order of their hash, so the sample is reproducible, and spreads the
    letters over them.  The hash also tells where in a text its letters are taken, so that common
    openings weigh no more than anything else.
    """
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("h"))
    order = Window.partitionBy("lang").orderBy("h")
    first = rows.select("lang", "h").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= DOCUMENTS_PER_LANGUAGE)
    chosen = F.broadcast(first.drop("n"))  # a bounded number of hashes per language
    share = 16 * LETTERS_PER_LANGUAGE // DOCUMENTS_PER_LANGUAGE
    place = F.pmod("h", F.greatest(F.length("text") - share + 1, F.lit(1))).cast("int") + 1
    picked = rows.join(chosen, ["lang", "h"]).select("lang", "h", F.substring(F.col("text"), place, F.lit(share)).alias("text")).distinct().orderBy("lang", "h")
    texts: dict[str, list[tuple[int, str]]] = {}
    for row in picked.collect():
        texts.setdefault(row["lang"], []).append((row["h"], row["text"]))
    found = {}
    for lang, parts in texts.items():
        each = -(-LETTERS_PER_LANGUAGE // len(parts))
        starts = (h % max(1, len(p) - each + 1) for h, p in parts)
        found[lang] = "\n".join(p[start : start + each] for start, (_, p) in zip(starts, parts, strict=True))
    return found


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point: whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts every substring of ``codes``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for code in codes:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and code not in moves[at]:
            moves[at][code] = state
            at = link[at]
        if at >= 0:
            target = moves[at][code]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                clone = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = clone
                    at = link[at]
                link[target] = link[state] = clone
        last = state
    return moves


class CrossParser:
    """Phrase counts of texts against every language's reference text.

    Codes: 0 filler, 1 word break, 2 a letter that no reference text has, then the letters.
    A table entry holds twice the next state's row offset, plus 1 where a new phrase starts.
    """

    def __init__(self, references: dict[str, str]):
        self.languages = sorted(references)
        letters = sorted({c for t in references.values() for c in t.lower() if c.isalpha()})
        self.code = np.where(_letters(), 2, 1).astype(np.uint16)
        self.code[[ord(c) for c in letters]] = np.arange(3, 3 + len(letters))
        self.width = 3 + len(letters)
        self.tables, self.bits = [], []
        for lang in self.languages:
            codes = self.codes(references[lang]).tolist()
            moves = suffix_automaton(codes)
            states = np.full((len(moves), self.width), -1, np.int64)
            for state, ways in enumerate(moves):
                states[state, list(ways)] = list(ways.values())
            start = np.where(states[0] < 0, 0, states[0])
            table = np.where(states < 0, start * self.width * 2 + 1, states * self.width * 2)
            table[:, 0] = np.arange(len(moves)) * self.width * 2
            self.tables.append(table.astype(np.int32).ravel())
            self.bits.append(np.log2(len(codes) + 2))

    def codes(self, text: str) -> np.ndarray:
        """Letters and single word breaks of ``text``."""
        codes = self.code[np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)]
        breaks = codes == 1
        return codes[~(breaks & np.concatenate(([True], breaks[:-1])))]

    def rates(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter for each text and language, and the number of letters and breaks."""
        coded = [self.codes(t) for t in texts]
        sizes = np.array([len(c) if (c > 1).any() else 0 for c in coded], np.int64)
        rows = -(-sizes // STRETCH)
        if not rows.sum():
            return np.zeros((len(texts), len(self.languages))), sizes
        padded = np.zeros(rows.sum() * STRETCH, np.int32)
        for codes, size, row in zip(coded, sizes, np.cumsum(rows) - rows, strict=True):
            padded[row * STRETCH : row * STRETCH + size] = codes[:size]
        columns = np.ascontiguousarray(padded.reshape(-1, STRETCH).T)
        owner = np.repeat(np.arange(len(texts)), rows)
        rates = np.zeros((len(texts), len(self.languages)))
        for k, table in enumerate(self.tables):
            at = np.zeros(columns.shape[1], np.int32)
            phrases = np.ones(columns.shape[1], np.int32)
            for column in columns:
                at = table[(at >> 1) + column]
                phrases += at & 1
            rates[:, k] = np.bincount(owner, phrases, len(texts)) * self.bits[k] / np.maximum(sizes, 1)
        return rates, sizes

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text, and the margin to the next best as a score from 0 to 1."""
        rates, sizes = self.rates(texts)
        ordered = np.sort(rates, axis=1)
        best, second = ordered[:, 0], ordered[:, min(1, len(self.languages) - 1)]
        score = np.where(sizes > 0, 1.0 - 0.5 * np.exp2(-(second - best) * 4), 0.0)
        names = [self.languages[i] if n else UNKNOWN for i, n in zip(rates.argmin(axis=1), sizes, strict=True)]
        return names, score


@lru_cache(maxsize=2)
def _parser(references: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(references))


def identify_language(docs: DataFrame, references: dict[str, str]) -> DataFrame:
    """doc_id, lang_pred and score of every document's whole text; other columns are carried.

    ``references`` comes from ``reference_texts``.  Without any language all is ``und``.
    """
    known = tuple(sorted(references.items()))
    carried = [c for c in docs.columns if c not in ("text", "lang_pred", "score")]
    rows = docs.select(*carried, "text")

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column(len(carried)).to_pylist()]
            for start, end in slices(texts):
                names, score = _parser(known).predict(texts[start:end]) if known else ([UNKNOWN] * (end - start), np.zeros(end - start))
                kept = [batch.column(i).slice(start, end - start) for i in range(len(carried))]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(names, pa.string()), pa.array(score, pa.float64())], names=[*carried, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "text")
    return rows.mapInArrow(run, f"{fields}, lang_pred string, score double")
