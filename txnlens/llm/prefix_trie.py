"""A trie of conversations by shared opening turns, with what a prefix cache would save.

Conversations of one family (a hundred consecutive ids) share openings: each is rebuilt from the
first turns of the family's first conversation and its own later turns.  Every distinct sequence of
opening turns is a node; conversations that start with it are its members.

No conversation, family or node is ever gathered in one task.  A prefix is named by the XOR of 128-bit
marks of its turns, each of which depends on the turn's content and depth, so that the name can be
put together from parts.  Subtree sums climb the trie in bands of fixed height: nodes add themselves
to their ancestors within the band only; the sums of band roots, a much lower trie, are completed in
the same way and then passed on to the band above.  So a node gives rise to no more rows than a band
is high, and the number of rounds follows the logarithm of the depth.

Null roles and texts count as empty.  Turns are ordered with nulls first; turns that tie are ordered
by role, then by the first ``TIE_CHARS`` characters of the text, then by a digest.  Repeated turns all
count.  Texts may have any length, and other columns play no part.  An empty table has no nodes.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.llm.order import numbered
from txnlens.runtime import new_run_dir, stage

#: Conversations in a family, and the number of shared-opening lengths (0 to 5).
FAMILY = 100
OPENINGS = 6
TIE_CHARS = 64
#: Levels that a node's sums climb at a time.
BAND = 16
#: Depths of one conversation that are put in order by one task.
SEGMENT = 1_024
#: Conversation ids that are joined to one text before they are hashed.
IDS_PER_PIECE = 512

NODE = ["depth", "a", "b"]


def _half(digest: Column, start: int) -> Column:
    return F.conv(F.substring(digest, start, 16), 16, -10).cast("bigint")


def _turns(conversations: DataFrame, path: str) -> DataFrame:
    """Every turn's place in the order of all turns, its content's digest and its length."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.select("conv_id", "turn", role.alias("role"), F.substring(text, 1, TIE_CHARS).alias("opening"), F.length(text).alias("chars"), F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("digest"))
    order = [F.asc("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("opening"), F.asc("digest")]
    return numbered(turns, order, path, "place").select("conv_id", "place", "chars", _half(F.col("digest"), 1).alias("x"), _half(F.col("digest"), 17).alias("y"))


def _plans(turns: DataFrame) -> DataFrame:
    """What each conversation is rebuilt from: ``shared`` turns of its family, own ones after ``dropped``."""
    own = turns.groupBy("conv_id").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("turns"))
    leaders = own.where(F.col("conv_id") % FAMILY == 0).select(F.col("conv_id").alias("family"), F.col("turns").alias("family_turns"))
    own = own.withColumns({"family": F.col("conv_id") - F.col("conv_id") % FAMILY, "dropped": F.crc32(F.col("conv_id").cast("string")) % OPENINGS})
    shared = F.least("dropped", F.coalesce("family_turns", F.lit(0)))
    return own.join(leaders, "family", "left").withColumn("shared", shared).withColumn("length", F.col("shared") + F.greatest(F.col("turns") - F.col("dropped"), F.lit(0))).drop("family_turns")


def _rebuilt(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the rebuilt conversations, from depth 1, and a textless one at depth 0 for each."""
    number = F.col("place") - F.col("first") + 1
    content = ["chars", "x", "y"]
    own = turns.join(plans, "conv_id").where(number > F.col("dropped")).select("conv_id", "length", (number - F.col("dropped") + F.col("shared")).alias("depth"), *content)
    openings = turns.where(F.col("conv_id") % FAMILY == 0).join(plans.select("conv_id", "first"), "conv_id").where(number < OPENINGS)
    openings = openings.select(F.col("conv_id").alias("family"), number.alias("depth"), *content)
    shared = plans.join(openings, "family").where(F.col("depth") <= F.col("shared")).select("conv_id", "length", "depth", *content)
    tops = plans.select("conv_id", "length", *[F.lit(0).cast("bigint").alias(c) for c in ("depth", *content)])
    return own.unionByName(shared).unionByName(tops)


def _prefixes(rebuilt: DataFrame) -> DataFrame:
    """The name (a, b) of each conversation's prefix at each depth, and that of the prefix above."""
    marks = {"a": F.xxhash64("depth", "x", "y"), "b": F.xxhash64("y", "depth", "x")}
    marked = rebuilt.withColumns({c: F.when(F.col("depth") > 0, m).otherwise(0) for c, m in marks.items()})
    marked = marked.withColumn("segment", F.floor(F.col("depth") / SEGMENT))
    # Only conversations of more than one segment have something to carry over.
    sums = marked.where(F.col("length") >= SEGMENT).groupBy("conv_id", "segment").agg(*[F.bit_xor(c).alias(c) for c in "ab"])
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select("conv_id", "segment", *[F.bit_xor(c).over(earlier).alias(f"carried_{c}") for c in "ab"])
    so_far = Window.partitionBy("conv_id", "segment").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = marked.withColumns({f"in_segment_{c}": F.bit_xor(c).over(so_far) for c in "ab"}).join(carried, ["conv_id", "segment"], "left")
    names = {c: F.col(f"in_segment_{c}").bitwiseXOR(F.coalesce(f"carried_{c}", F.lit(0))) for c in "ab"}
    return named.select("conv_id", "depth", "chars", (F.col("depth") == F.col("length")).alias("is_end"), *[n.alias(c) for c, n in names.items()], *[n.bitwiseXOR(F.col(c)).alias(f"above_{c}") for c, n in names.items()])


def _subtree_sums(nodes: DataFrame, prefixes: DataFrame, deepest: int, band: int, path: str, step: int = 1) -> DataFrame:
    """``leaves`` and ``saved`` summed over each node's subtree, where nodes lie ``step`` levels apart.

    ``conv_id`` is any member of a node; its prefixes are the node's ancestors.
    """
    height = band * step
    levels = prefixes.where(F.col("depth") % step == 0).select("conv_id", "depth", "a", "b", F.floor(F.col("depth") / height).alias("band"))

    def climb(found: DataFrame, bands_up: int) -> DataFrame:
        lower = found.select("conv_id", F.col("depth").alias("from"), "leaves", "saved", (F.floor(F.col("depth") / height) - bands_up).alias("band"))
        return lower.join(levels, ["conv_id", "band"]).where(F.col("depth") <= F.col("from")).select("conv_id", *NODE, "leaves", "saved")

    def total(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))

    within = climb(nodes, 0)
    if deepest < height:
        return total(within)
    roots = stage(total(within.where(F.col("depth") % height == 0)), f"{path}/roots_{height}")
    complete = stage(_subtree_sums(roots, prefixes, deepest, band, path, height), f"{path}/complete_{height}")
    return total(within.unionByName(climb(complete.where(F.col("depth") > 0), 1)))


def _end_digests(prefixes: DataFrame, path: str) -> DataFrame:
    """SHA-256 of the ids, in order, of the conversations that end at each node.

    Ids are sorted and joined to pieces of bounded size by all tasks.  Only the hash itself, which
    has to read its message from start to end, runs over a node's pieces one by one.
    """
    ends = numbered(prefixes.where("is_end").select(*NODE, "conv_id"), [F.asc(c) for c in (*NODE, "conv_id")], path, "place")
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    pieces = ends.groupBy(*NODE, F.floor(F.col("place") / IDS_PER_PIECE).alias("piece")).agg(F.array_join(ids, ",").alias("ids"))

    def run(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids")), strict=True):
                if key == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = key, hashlib.sha256()
                digest.update(ids.encode())
            yield _digest_rows(done)
        yield _digest_rows([(*node, digest.hexdigest())] if node else [])

    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").mapInArrow(run, "depth bigint, a bigint, b bigint, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    schema = pa.schema([*((c, pa.int64()) for c in NODE), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema=schema)


def prefix_trie(conversations: DataFrame, band: int = BAND) -> DataFrame:
    """One row per node: its smallest member, size, children, leaves below, and characters saved.

    ``saved_tokens`` counts a node's last text once for each member but one, over the whole subtree;
    ``ends_sha256`` is the digest of the comma-joined ids of the conversations that end at the node.
    """
    run_dir = new_run_dir(conversations.sparkSession, "prefix_trie")
    turns = _turns(conversations, f"{run_dir}/turns")
    plans = stage(_plans(turns), f"{run_dir}/plans")
    prefixes = stage(_prefixes(stage(_rebuilt(turns, plans), f"{run_dir}/rebuilt")), f"{run_dir}/prefixes")
    facts = [F.any_value(c).alias(c) for c in ("chars", "above_a", "above_b")]
    nodes = stage(prefixes.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *facts), f"{run_dir}/nodes")

    below = nodes.where(F.col("depth") > 0)
    children = below.groupBy((F.col("depth") - 1).alias("depth"), F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    own = nodes.select("conv_id", *NODE, (F.col("n_children") == 0).cast("bigint").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    deepest = plans.agg(F.max("length")).first()[0] or 0
    sums = _subtree_sums(stage(own, f"{run_dir}/own"), prefixes, deepest, band, run_dir).drop("conv_id")

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(sums, NODE).join(_end_digests(prefixes, f"{run_dir}/ends"), NODE, "left").join(parents, ["depth", "above_a", "above_b"], "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
