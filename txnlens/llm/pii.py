"""Personal data in text: fixed patterns, widened by a conditional random field.

The patterns find e-mail addresses, IPv4 addresses, card numbers and phone numbers with a
country code.  A linear-chain conditional random field adds what they miss: numbers written
in other shapes.  Its features are word shapes, the word before, and cue words close by, further
ahead and behind, so a telling shape needs no cue; it is trained on ``EXAMPLES`` and decoded by Viterbi for all chains of a batch
at once.  Only tokens with a digit can be part of such a span, so the text falls into short
independent chains around them, and text without digits needs no decoding.

Spans are in code points, end exclusive.  Null counts as empty and has no spans.  Texts are read
whole at any length, about a million characters at a time.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnlens.llm.chunks import free_worker_memory, slices
from txnlens.runtime import bound_arrow_batches

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only fail as a whole run of digits, so none needs to start inside one.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> list[Span]:
    """Addresses around each @; walking outwards from it keeps long words linear."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)
    return found


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def pattern_spans(text: str) -> list[Span]:
    """Pattern matches by kind, then position; matches that fail their check are dropped."""
    found = _emails(text)
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


#: Labelled training text; all names and numbers are invented.  [kind|text] marks a span.
EXAMPLES = (
    "call me at [phone|(212) 555-0143] after six",
    "phone [phone|212-555-0178] or write",
    "tel. [phone|030 555 0199] from nine",
    "Telefon [phone|089 5550 112] und Post",
    "téléphone [phone|01 55 50 01 44] le matin",
    "teléfono [phone|91 555 01 27] por la tarde",
    "mobile [phone|07700 900123] works best",
    "fax [phone|(415) 555-0190] is off",
    "ring [phone|555-0134] today",
    "her number is phone [phone|(646) 555-0111] now",
    "my ssn is [ssn|078-05-1120] as filed",
    "social security number [ssn|219-09-9999] on file",
    "SSN: [ssn|457-55-5462] was sent",
    "passport [passport|X1234567] expires soon",
    "Reisepass [passport|C01X00T47] gilt noch",
    "passport no. [passport|533380006] issued",
    "iban [iban|DE89370400440532013000] for rent",
    "IBAN: [iban|FR7630006000011234567890189] merci",
    "pay to iban [iban|GB29NWBK60161331926819] please",
    "the year 1984 was cold",
    "order 383181 shipped on 2024-03-01",
    "version 3.11.2 of 2023 fixes 14 bugs",
    "section 12 has 345 pages",
    "on 12-05-2021 we sold 1,200 units",
    "build 20240115 passed 3021 tests",
    "about 349892180623 rows were read",
    "item 0810992847249404 is in stock",
    "page 12 of 340 in volume 7",
    "from 9 to 17 with 30 minutes off",
    "error 404 at line 2231",
    "ticket 555-1234 was closed",
    "the code b44e15e09fd311c3 is a hash",
    "token = 2abc3ff2ca8fb1e4c565 is unset",
    "room 212 on floor 5",
    "it rose 3.5% to 118.25 points",
    "licensed under version 2.0 of 2004",
    "chapter 3 verse 16",
    "model X1234567 sells for 99",
    "isbn 978-3-16-148410-0 in print",
    "part 219-09-9999 is sold out",
    "SSN of the applicant is [ssn|078-05-1120]",
    "the social security number that the clerk wrote down was [ssn|219-09-9999]",
    "[ssn|457-55-5462] is my ssn",
    "he gave [ssn|457-55-5462] at the desk",
    "[phone|212-555-0178] (phone)",
    "[phone|555-0134] is my phone",
    "[phone|030 555 0199] (Telefon)",
    "[phone|(212) 555-0143]",
    "[phone|212-555-0178]",
    "we are at [phone|(415) 555-0190] all day",
    "reach us under [phone|646-555-0111] today",
    "the phone of the night desk is [phone|646-555-0111]",
    "[passport|X1234567] is the passport of the guest",
    "the passport of the guest has number [passport|C01X00T47]",
    "send it to [iban|DE89370400440532013000] by May",
    "the phone costs 300 in 2024",
    "12 phone lines and 3 fax lines",
    "his phone broke in 2019 after 14 months",
    "a call on 2024-03-01 took 45 minutes",
    "pages 212-555 and 1014-1020",
    "volume 7 (2020) 115-120",
    "383181",
    "2024-03-01 12:30:15",
    "part 212-555-0178 is sold out",
    "order 646-555-0111 shipped",
    "X1234567",
)
#: Words that announce a kind of number.
CUES = {
    "phone": "phone tel telephone telefon téléphone teléfono mobile fax call ring handy",
    "ssn": "ssn social security",
    "passport": "passport reisepass passeport pasaporte",
    "iban": "iban",
}
_CUE = {word: kind for kind, words in CUES.items() for word in words.split()}
_TOKEN = re.compile(r"[^\s\[\]|]+")
_MARK = re.compile(r"\[(\w+)\|([^\]]+)\]")
_DIGIT_WORD = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*")
#: Words close to a chain, before or behind it, and further words before it that can say what it is.
REACH, FURTHER = 3, 7
#: Tokens decoded at once, counting the padding to the longest chain.
DECODED = 20_000
EDGES = "\"'.,;:!?<>{}[]*#$%&"


def shape(word: str) -> str:
    """Letters as x or X and digits as d; runs beyond four look alike."""
    coarse = re.sub(r"[0-9]", "d", re.sub(r"[^\W\d_]", lambda m: "X" if m[0].isupper() else "x", word))
    return re.sub(r"(.)\1{4,}", r"\1\1\1\1+", coarse)


def chains(text: str) -> list[tuple[list[tuple[int, int]], list[list[str]]]]:
    """Runs of neighbouring tokens with digits: their spans, and the features of each token."""
    runs: list[list[tuple[int, int]]] = []
    for m in _DIGIT_WORD.finditer(text):
        start, end = m.span()
        while start < end and text[start] in EDGES:
            start += 1
        while end > start and text[end - 1] in EDGES:
            end -= 1
        if runs and text[runs[-1][-1][1] : start] == " ":
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
    found = []
    for run in runs:
        start, end = run[0][0], run[-1][1]
        ahead = [w.strip(EDGES + "()").lower() for w in text[max(0, start - 150) : start].split()[-REACH - FURTHER :]]
        behind = [w.strip(EDGES + "()").lower() for w in text[end : end + 60].split()[:REACH]]
        first_cue = lambda near: next((_CUE[w] for w in near if w in _CUE), "none")
        cue, far, after = first_cue(ahead[: -REACH - 1 : -1]), first_cue(ahead[-REACH - 1 :: -1] if len(ahead) > REACH else []), first_cue(behind)
        before = ahead[-1] if ahead else ""
        words = [text[s:e] for s, e in run]
        features = []
        for i, word in enumerate(words):
            seen = shape(word)
            features.append(["bias", f"cue={cue}", f"shape={seen}", f"cue+shape={cue}+{seen}", f"first={i == 0}+{cue}", f"length={min(len(word), 20)}+{cue}", f"far+shape={far}+{seen}", f"after+shape={after}+{seen}", f"before={before}"])
        found.append((run, features))
    return found


class Crf:
    """Linear-chain conditional random field with one label per token."""

    def __init__(self, labels: list[str], features: dict[str, int]):
        self.labels, self.features = labels, features
        self.emit = np.zeros((len(features) + 1, len(labels)))
        self.move = np.zeros((len(labels), len(labels)))

    def scores(self, sequences: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        """Label scores of each token, padded to the longest chain, and the chains' lengths."""
        lengths = np.array([len(s) for s in sequences])
        width = max((len(f) for s in sequences for f in s), default=1)
        ids = np.full((len(sequences), lengths.max(), width), len(self.features))
        for i, sequence in enumerate(sequences):
            for j, names in enumerate(sequence):
                ids[i, j, : len(names)] = [self.features.get(n, len(self.features)) for n in names]
        self.ids = ids
        return self.emit[ids].sum(axis=2), lengths

    def posteriors(self, scores: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each token's label, and the expected moves between labels."""
        n, steps, k = scores.shape
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0]
        for t in range(1, steps):
            ahead[:, t] = scores[:, t] + _log_sum(ahead[:, t - 1, :, None] + self.move, 1)
        for t in range(steps - 2, -1, -1):
            step = _log_sum(self.move + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where((t + 1 < lengths)[:, None], step, 0)
        total = _log_sum(ahead[np.arange(n), lengths - 1], 1)
        inside = np.arange(steps) < lengths[:, None]
        state = np.exp(ahead + behind - total[:, None, None]) * inside[..., None]
        moves = np.zeros((k, k))
        for t in range(1, steps):
            pair = ahead[:, t - 1, :, None] + self.move + (scores[:, t] + behind[:, t])[:, None, :] - total[:, None, None]
            moves += np.exp(pair[inside[:, t]]).sum(axis=0)
        return state, moves

    def fit(self, sequences: list[list[list[str]]], labels: list[list[int]], rounds: int = 300, rate: float = 0.5, decay: float = 0.01) -> Crf:
        """Maximise the regularised likelihood by adaptive gradient steps."""
        _, lengths = self.scores(sequences)
        truth = np.zeros((len(sequences), lengths.max(), len(self.labels)))
        moved = np.zeros_like(self.move)
        for i, row in enumerate(labels):
            truth[i, np.arange(len(row)), row] = 1
            np.add.at(moved, (row[:-1], row[1:]), 1)
        seen_emit, seen_move = np.full_like(self.emit, 1e-6), np.full_like(self.move, 1e-6)
        for _ in range(rounds):
            state, moves = self.posteriors(self.emit[self.ids].sum(axis=2), lengths)
            emit = np.zeros_like(self.emit)
            np.add.at(emit, self.ids, (truth - state)[:, :, None, :])
            emit -= decay * self.emit
            emit[-1] = 0
            move = moved - moves - decay * self.move
            seen_emit += emit**2
            seen_move += move**2
            self.emit += rate * emit / np.sqrt(seen_emit)
            self.move += rate * move / np.sqrt(seen_move)
        return self

    def decode(self, sequences: list[list[list[str]]]) -> list[list[str]]:
        """The most likely labels of each chain, by Viterbi over all chains at once."""
        if not sequences:
            return []
        scores, lengths = self.scores(sequences)
        n, steps, _ = scores.shape
        best, back = scores[:, 0], np.zeros(scores.shape, np.int64)
        final = best.copy()
        for t in range(1, steps):
            ways = best[:, :, None] + self.move
            back[:, t] = ways.argmax(axis=1)
            best = ways.max(axis=1) + scores[:, t]
            final = np.where((t < lengths)[:, None], best, final)
        at = final.argmax(axis=1)
        path = np.zeros((n, steps), np.int64)
        for t in range(steps - 1, -1, -1):
            path[:, t] = at
            at = np.where(t < lengths, back[np.arange(n), t, at], at)
        return [[self.labels[i] for i in row[:size]] for row, size in zip(path, lengths, strict=True)]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


@lru_cache(maxsize=1)
def trained_model() -> Crf:
    """The field trained on ``EXAMPLES``; takes well under a second, once per worker."""
    labels = ["none", "phone", "ssn", "passport", "iban"]
    sequences, truth = [], []
    for example in EXAMPLES:
        marks, text, at = [], "", 0
        for m in _MARK.finditer(example):
            text += example[at : m.start()]
            marks.append((m[1], len(text), len(text) + len(m[2])))
            text += m[2]
            at = m.end()
        text += example[at:]
        for run, features in chains(text):
            sequences.append(features)
            truth.append([labels.index(next((k for k, s, e in marks if s <= start < e), "none")) for start, _ in run])
    names = sorted({f for s in sequences for token in s for f in token})
    return Crf(labels, {name: i for i, name in enumerate(names)}).fit(sequences, truth)


def find_spans(texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans, and the spans the field adds outside of them."""
    base = [pattern_spans(t) for t in texts]
    owners, runs, sequences = [], [], []
    for i, text in enumerate(texts):
        for run, features in chains(text):
            owners.append(i)
            runs.append(run)
            sequences.append(features)
    added: list[list[Span]] = [[] for _ in texts]
    order, first = sorted(range(len(sequences)), key=lambda c: -len(sequences[c])), 0
    while first < len(order):
        part = order[first : first + max(1, DECODED // len(sequences[order[first]]))]
        first += len(part)
        for chain, labels in zip(part, trained_model().decode([sequences[c] for c in part]), strict=True):
            i, run = owners[chain], runs[chain]
            at = 0
            while at < len(run):
                end = at
                while end + 1 < len(run) and labels[end + 1] == labels[at]:
                    end += 1
                start, stop = run[at][0], run[end][1]
                if labels[at] != "none" and not any(s < stop and start < e for _, s, e in base[i]):
                    added[i].append((labels[at], start, stop))
                at = end + 1
    return list(zip(base, added, strict=True))


def _listed(spans: list[Span]) -> str:
    order = {k: i for i, k in enumerate(KINDS)}
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (order.get(x[0], len(order)), x[0], x[1])))


def detect(docs: DataFrame) -> DataFrame:
    """Spans in each document's whole text.

    Returns doc_id, n_email, n_ip, n_card, n_phone (pattern matches), base_sha256 (of the
    pattern spans as ``kind:start:end``, joined by commas) and spans (all spans, likewise).
    """
    bound_arrow_batches(docs.sparkSession)
    rows = docs.select("doc_id", "text")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"]

    def run(batches):
        free_worker_memory()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, end in slices(texts):
                found = find_spans(texts[start:end])
                counts = [pa.array([sum(s[0] == k for s in base) for base, _ in found], pa.int64()) for k in KINDS]
                digests = pa.array([hashlib.sha256(_listed(base).encode()).hexdigest() for base, _ in found], pa.string())
                listed = pa.array([_listed(b + a) for b, a in found], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), *counts, digests, listed], names=names)

    return rows.mapInArrow(run, f"doc_id {id_type}, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string")


def mask(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in angle brackets; overlaps merge."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; null stays null, other columns stay."""
    bound_arrow_batches(docs.sparkSession)
    place = docs.columns.index("text")

    def run(batches):
        free_worker_memory()
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for start, end in slices([t or "" for t in texts]):
                part, rows = texts[start:end], batch.slice(start, end - start)
                found = find_spans([t or "" for t in part])
                masked = pa.array([t if t is None else mask(t, base + added) for t, (base, added) in zip(part, found, strict=True)], pa.string())
                yield pa.RecordBatch.from_arrays([masked if i == place else c for i, c in enumerate(rows.columns)], names=batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
