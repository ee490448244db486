"""Near-duplicate classes by weighted Jaccard similarity of five-word shingles.

A document is the multiset of its five-word shingles.  BagMinHash draws its signature: every
shingle runs a Poisson process over time and weight, the weight axis is cut into intervals
that double in length, and points above the shingle's count are thinned out.  Each slot keeps
its earliest point, and two documents agree in a slot with a probability equal to their
weighted Jaccard similarity.  Only the points before a short horizon are ever generated.

Documents that agree in a band of slots share a bucket.  Buckets are never compared as all
pairs.  First two leaders of each bucket meet all of its members, which gathers a large group
of copies.  Then all members meet delegates of their bucket that are not yet in their class.
All pairs are seen in a bucket that has no more members than delegates.
Texts that share a bucket with another text get a second, finer signature.  Pairs in which it
differs too much are dropped, the others are verified on the texts.

The members of larger buckets that are not delegates there meet by their rarest shingles.  With
all shingles in one order, similar texts share one so early that enough of both texts is left
after it.  Shingles held by a single class come first and link nothing, so neither a large
group of copies nor many pages on one template are compared as all pairs.  This search is exact.

Words are lower-case and parted by white space.  A text of one to four words is one shingle.
A null text, or one without words, is a class of its own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.llm.chunks import free_worker_memory, slices
from txnlens.llm.graph import components
from txnlens.runtime import arrow_batches, new_run_dir, stage

WORDS = 5
SIMILARITY = 0.8
#: A pair at the threshold misses every band once in 10,000 pairs.
BANDS, ROWS = 24, 5
SLOTS = BANDS * ROWS
#: Members of a bucket that meet all others of another class; the rest meet by rare shingles.
DELEGATES = 16
#: Slots of the finer signature, bits kept of each, and 64-bit words that hold them.
FINE_SLOTS, BITS = 512, 2
BIT_WORDS = FINE_SLOTS * BITS // 64
#: Texts that pass from Spark to a Python worker at once.
BATCH = "8m"
#: Characters that a worker sketches or compares at once.
CHARS = 500_000

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def _mix(x: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, as text number, 48-bit hash and count.

    A shingle's hash is that of its characters, taken from running sums over the whole batch.
    """
    split = [t.lower().split() for t in texts]
    sizes = np.array([len(w) for w in split])
    if not sizes.sum():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    joined = np.frombuffer("".join(" ".join(w) + " " for w in split if w).encode("utf-32-le"), np.uint32)
    powers = np.full(len(joined), _ODD, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_mix(joined.astype(np.uint64) + np.uint64(1)) * powers)))
    starts = np.concatenate(([0], np.flatnonzero(joined == 32) + 1))
    owner = np.repeat(np.arange(len(texts)), sizes)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(owner)) - first[owner]
    begins = np.flatnonzero(place <= np.maximum(sizes[owner] - WORDS, 0))
    ends = np.minimum(begins + WORDS, first[owner[begins]] + sizes[owner[begins]])
    inverse = np.full(len(joined), _INVERSE, np.uint64)
    inverse[0] = 1
    shift = np.multiply.accumulate(inverse)[starts[begins]]
    hashes = _mix((sums[starts[ends]] - sums[starts[begins]]) * shift)
    keys, counts = np.unique((owner[begins].astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)), return_counts=True)
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts


def bag_min_hash(owner: np.ndarray, shingles: np.ndarray, counts: np.ndarray, texts: int, slots: int = SLOTS) -> np.ndarray:
    """Signature of each text, as ``slots`` unsigned 32-bit values; rows of texts without shingles are 0."""
    earliest = np.full((texts, slots), np.inf)
    horizon = 8.0 / np.maximum(np.bincount(owner, counts, texts), 1)
    todo = np.zeros(texts, bool)
    todo[owner] = True
    while todo.any():
        rows = np.flatnonzero(todo[owner])
        low, length, level = 0, 1, 0
        while len(rows):
            _draw(earliest, owner[rows], shingles[rows], counts[rows], horizon, low, length, level)
            low, length, level = low + length, max(1, low + length), level + 1
            rows = rows[counts[rows] > low]
        todo &= np.isinf(earliest).any(axis=1)
        horizon[todo] *= 2
    earliest[np.isinf(earliest)] = 0
    return (_mix(earliest.view(np.uint64)) >> np.uint64(32)).astype("<u4")


def _draw(earliest: np.ndarray, owner: np.ndarray, shingles: np.ndarray, counts: np.ndarray, horizon: np.ndarray, low: int, length: int, level: int) -> None:
    """Points of each shingle's process on the weights (low, low + length] up to its text's horizon."""
    time, point, slots = np.zeros(len(owner)), 0, earliest.shape[1]
    while len(owner):
        point += 1
        draw = _mix(shingles * np.uint64(_ODD) + np.uint64(level << 32 | point))
        time = time - np.log((np.float64(1) + (draw >> np.uint64(12))) / 2**52) / (slots * length)
        inside = time <= horizon[owner]
        owner, shingles, counts, time, draw = owner[inside], shingles[inside], counts[inside], time[inside], draw[inside]
        place = _mix(draw + np.uint64(1))
        weight = low + 1 + (place >> np.uint64(32)) % np.uint64(length)
        real = weight <= counts.astype(np.uint64)
        slot = ((place & np.uint64(0xFFFFFFFF)) % np.uint64(slots)).astype(np.int64)
        np.minimum.at(earliest, (owner[real], slot[real]), time[real])


def similarities(left: list[str], right: list[str]) -> np.ndarray:
    """Exact weighted Jaccard similarity of each pair of texts; a text in many pairs is cut up once."""
    number: dict[str, int] = {}
    a, b = (np.array([number.setdefault(t, len(number)) for t in side], np.int64) for side in (left, right))
    owner, shingles, counts = shingle_counts(list(number))
    sizes, totals = np.bincount(owner, minlength=len(number)), np.bincount(owner, counts, len(number))
    first = np.cumsum(sizes) - sizes

    def keyed(texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pair = np.repeat(np.arange(len(texts)), sizes[texts])
        place = np.arange(len(pair)) - np.repeat(np.cumsum(sizes[texts]) - sizes[texts], sizes[texts]) + first[texts][pair]
        return pair.astype(np.uint64) << np.uint64(48) | shingles[place], counts[place]

    (keys_a, counts_a), (keys_b, counts_b) = keyed(a), keyed(b)
    common, i, j = np.intersect1d(keys_a, keys_b, assume_unique=True, return_indices=True)
    both = np.bincount((common >> np.uint64(48)).astype(np.int64), np.minimum(counts_a[i], counts_b[j]), len(a))
    return both / np.maximum(totals[a] + totals[b] - both, 1)


def band_buckets(signatures: np.ndarray) -> np.ndarray:
    """The bucket of each band, as signed 64-bit values."""
    buckets = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signatures), BANDS))
    for row in range(ROWS):
        buckets = _mix(buckets * np.uint64(_ODD) + signatures[:, row::ROWS] + np.uint64(1))
    return buckets.view(np.int64)


def lowest_bits(signatures: np.ndarray) -> np.ndarray:
    """The lowest ``BITS`` bits of all slots, packed into signed 64-bit values."""
    bits = np.concatenate([(signatures >> bit & 1).astype(bool) for bit in range(BITS)], axis=1)
    return np.packbits(bits, axis=1).view(np.int64)


def most_differing_bits(similarity: float) -> int:
    """Bits in which texts of this similarity differ, plus four standard deviations."""
    apart = 1 - similarity
    mean = apart * BITS / 2
    return int(FINE_SLOTS * mean + 4 * (FINE_SLOTS * (apart * BITS * (BITS + 1) / 4 - mean**2)) ** 0.5)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel())


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, digest of the words (null where there are none) and buckets."""
    rows = docs.select("doc_id", "text")

    def run(batches):
        free_worker_memory()
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, end in slices(texts, CHARS):
                part = texts[start:end]
                buckets = band_buckets(bag_min_hash(*shingle_counts(part), len(part)))
                digests = [hashlib.blake2b(" ".join(w).encode(), digest_size=16).digest() if (w := t.lower().split()) else None for t in part]
                columns = [batch.column(0).slice(start, end - start), pa.array(digests, pa.binary()), _lists(buckets)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "digest", "buckets"])

    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, digest binary, buckets array<bigint>")


def with_bits(texts: DataFrame) -> DataFrame:
    """The rows (doc_id, text) with the bits of their finer signature."""

    def run(batches):
        free_worker_memory()
        for batch in batches:
            values = batch.column(1).to_pylist()
            for start, end in slices(values, CHARS):
                bits = lowest_bits(bag_min_hash(*shingle_counts(values[start:end]), end - start, FINE_SLOTS))
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays([*part.columns, _lists(bits)], names=["doc_id", "text", "bits"])

    return texts.mapInArrow(run, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, text string, bits array<bigint>")


def _verify(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts are at least ``similarity`` alike."""
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    def check(batches):
        free_worker_memory()
        for batch in batches:
            left, right = (batch.column(i).to_pylist() for i in (2, 3))
            for start, end in slices([a + b for a, b in zip(left, right, strict=True)], CHARS):
                close = pa.array(similarities(left[start:end], right[start:end]) >= similarity)
                yield batch.select(["a", "b"]).slice(start, end - start).filter(close)

    both = pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b")
    return both.mapInArrow(check, pairs.schema)


def _candidates(members: DataFrame, others: DataFrame, apart: Column, similarity: float) -> DataFrame:
    """Pairs of a bucket's members and its ``others`` that are ``apart`` and have similar signatures."""
    differing = sum(F.bit_count(F.col("bits")[i].bitwiseXOR(F.col("other_bits")[i])) for i in range(BIT_WORDS))
    close = members.join(others, "bucket").where(apart).where(differing <= most_differing_bits(similarity))
    return close.select(F.least("member", "other").alias("a"), F.greatest("member", "other").alias("b")).distinct()


def _shingles(texts: DataFrame) -> DataFrame:
    """member, class, size (all shingles of the text), shingle and weight (its count) of the rows (member, class, text)."""

    def run(batches):
        free_worker_memory()
        for batch in batches:
            values = batch.column(2).to_pylist()
            for start, end in slices(values, CHARS):
                owner, shingles, counts = shingle_counts(values[start:end])
                sizes = np.bincount(owner, counts, end - start).astype(np.int64)
                columns = [*(batch.column(i).slice(start, end - start).take(pa.array(owner)) for i in (0, 1)), *map(pa.array, (sizes[owner], shingles.astype(np.int64), counts))]
                yield pa.RecordBatch.from_arrays(columns, names=["member", "class", "size", "shingle", "weight"])

    id_type = texts.schema["member"].dataType.simpleString()
    return texts.select("member", "class", "text").mapInArrow(run, f"member {id_type}, class {id_type}, size bigint, shingle bigint, weight bigint")


def _rare_pairs(texts: DataFrame, similarity: float, path: str) -> DataFrame:
    """Pairs (a, b) of different classes among ``texts`` (member, class, text) that can be ``similarity`` alike.

    A pair that is has common shingles of at least ``similarity / (1 + similarity)`` of both sizes.
    """
    shingles = stage(_shingles(texts), f"{path}/shingles")
    spread = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts"), F.min("class").alias("low"), F.max("class").alias("high"))
    held = shingles.join(spread.where("low != high").select("shingle", "texts"), "shingle")
    rest = Window.partitionBy("member").orderBy(F.desc("texts"), "shingle").rowsBetween(Window.unboundedPreceding, 0)
    least = similarity - 1e-9
    early = stage(held.withColumn("left", F.sum("weight").over(rest)).where(F.col("left") >= least * F.col("size")).drop("texts", "weight"), f"{path}/early")
    common = least / (1 + least)

    # both texts' sizes, in bands of 5 %, are part of the key, as far as enough is left for them
    band = lambda size: F.floor(20 * F.log(size))
    size, most = F.col("size"), F.col("left") / common - F.col("size")
    bands = lambda low, high: F.explode(F.sequence(band(low), band(F.greatest(low, high))))
    shorter = early.where(F.col("left") >= 2 * common * size).withColumn("low", band(size)).withColumn("high", bands(size, F.least(size / least, most)))
    longer = early.withColumn("high", band(size)).withColumn("low", bands(least * size, F.least(size, most)))
    longer = longer.select("shingle", "low", "high", *[F.col(c).alias(f"other_{c}") for c in ("member", "class", "size", "left")])

    # classes meet before their members do, so no class meets itself
    key = ["shingle", "low", "high"]
    apart = shorter.select(*key, "class").distinct().join(longer.select(*key, "other_class").distinct(), key).where("class != other_class")
    ordered = F.struct("size", "member") < F.struct("other_size", "other_member")
    enough = F.least("left", "other_left") >= common * (size + F.col("other_size"))
    met = shorter.join(apart, [*key, "class"]).join(longer, [*key, "other_class"]).where(ordered & enough)
    return met.select(F.least("member", "other_member").alias("a"), F.greatest("member", "other_member").alias("b")).distinct()


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, class_id (the smallest doc_id of its class) and kept.

    Texts with equal words are one text in all comparisons, so copies cost one row each.
    """
    with arrow_batches(docs.sparkSession, BATCH):
        return _near_duplicates(docs, similarity)


def _near_duplicates(docs: DataFrame, similarity: float) -> DataFrame:
    run_dir = new_run_dir(docs.sparkSession, "near_dedup")
    rows = stage(sketches(docs), f"{run_dir}/sketches")
    texts = rows.where("digest is not null").groupBy("digest").agg(F.min(F.struct("doc_id", "buckets")).alias("t"))
    texts = stage(texts.select("digest", F.col("t.doc_id").alias("text_id"), "t.buckets"), f"{run_dir}/distinct")

    # the rank is the same in all buckets, so that a class of many texts has few leaders
    bands = texts.select(F.explode("buckets").alias("bucket"), F.col("text_id").alias("member"))
    ranked = F.struct(F.xxhash64("member").alias("rank"), "member")
    led = bands.groupBy("bucket").agg(F.min(ranked).alias("first"), F.max(ranked).alias("last")).where("first.member != last.member")
    led = stage(led.select("bucket", F.array("first.member", "last.member").alias("leaders")), f"{run_dir}/leaders")
    members = stage(bands.join(led, "bucket").select("bucket", "member", F.array_contains("leaders", F.col("member")).alias("leads")), f"{run_dir}/members")
    compared = docs.select("doc_id", "text").join(members.select(F.col("member").alias("doc_id")).distinct(), "doc_id", "left_semi")
    compared = stage(with_bits(compared), f"{run_dir}/texts")
    shared = stage(members.join(compared.select(F.col("doc_id").alias("member"), "bits"), "member"), f"{run_dir}/buckets")
    leaders = shared.where("leads").select("bucket", F.col("member").alias("other"), F.col("bits").alias("other_bits"))
    pairs = stage(_candidates(shared, leaders, F.expr("member != other"), similarity), f"{run_dir}/leader_pairs")
    near_leaders = stage(_verify(pairs, compared, similarity), f"{run_dir}/near_leaders")
    classes = components(near_leaders, f"{run_dir}/gathered")

    rank = F.struct(F.xxhash64("member", "bucket"), "member")
    once = (F.col("class") != F.col("other_class")) & (rank > F.col("other_rank"))  # two delegates meet once
    known = classes.toDF("member", "class")
    grouped = shared.join(known, "member", "left").select("bucket", "member", "bits", F.coalesce("class", "member").alias("class"))
    grouped = stage(grouped, f"{run_dir}/grouped")
    # Filtered by place directly, so each task passes on its own lowest ranks only, also of a large bucket.
    drawn = grouped.withColumn("place", F.row_number().over(Window.partitionBy("bucket").orderBy(rank))).where(F.col("place") <= DELEGATES)
    drawn = stage(drawn.drop("place"), f"{run_dir}/delegates")
    delegates = drawn.select("bucket", rank.alias("other_rank"), F.col("member").alias("other"), F.col("class").alias("other_class"), F.col("bits").alias("other_bits"))
    new = stage(_candidates(grouped, delegates, once, similarity).join(pairs, ["a", "b"], "left_anti"), f"{run_dir}/delegate_pairs")
    near = stage(_verify(new, compared, similarity), f"{run_dir}/near_delegates")
    classes = components(known.toDF("a", "b").unionByName(near), f"{run_dir}/met")

    known = classes.toDF("member", "class")
    rest = grouped.join(drawn, ["bucket", "member"], "left_anti").select("member").distinct().join(known, "member", "left")
    rest = rest.join(compared.withColumnRenamed("doc_id", "member"), "member").select("member", F.coalesce("class", "member").alias("class"), "text")
    rare = stage(_rare_pairs(rest, similarity, f"{run_dir}/rare"), f"{run_dir}/rare_pairs")
    near = stage(_verify(rare, compared, similarity), f"{run_dir}/near_rare")
    classes = components(known.toDF("a", "b").unionByName(near), f"{run_dir}/linked")

    named = texts.select("digest", "text_id").join(classes, F.col("text_id") == F.col("node"), "left").select("digest", F.coalesce("component", "text_id").alias("text_id"))
    named = stage(named, f"{run_dir}/named")
    class_id = F.coalesce("text_id", "doc_id")
    return rows.select("doc_id", "digest").join(named, "digest", "left").select("doc_id", class_id.alias("class_id"), class_id.eqNullSafe(F.col("doc_id")).alias("kept"))
