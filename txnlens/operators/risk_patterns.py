"""Combinations of payment attributes in which fraud is markedly more frequent than overall.

Patterns of one, two and three attributes are found level by level.  A pattern can only matter if it
holds enough rows and enough frauds, and so must every part of it.  So values that are too rare are
dropped before pairs are counted, and pairs that are too rare before triples are.  Both bounds follow
from the parameters: at most ``1 / min_share`` values of any attribute, and as many of any pair of
attributes, go on to the next level.  That also bounds the tables that are broadcast.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.operators.features import amount_category
from txnlens.runtime import new_run_dir, stage

ATTRIBUTES = (
    "transaction_type",
    "merchant_category",
    "sender_age_group",
    "receiver_age_group",
    "sender_state",
    "sender_bank",
    "receiver_bank",
    "device_type",
    "network_type",
    "hour_of_day",
    "amount_category",
)

#: Bits of one value's number; a pattern's number holds those of its values side by side.
BITS = 20
LAST = (1 << BITS) - 1


def _counts(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_fraud").alias("frauds"))


def _longer(codes: Column, start: Column, length: int) -> Column:
    """Numbers of all patterns of ``length`` values, in order, among ``codes`` from place ``start`` on."""
    rest = F.slice(codes, start, F.size(codes))
    if length == 1:
        return rest
    ways = F.transform(rest, lambda x, i: F.transform(_longer(codes, start + i + 1, length - 1), lambda y: F.shiftleft(x, BITS * (length - 1)) + y))
    return F.flatten(ways)


def fraud_risk_patterns(table: DataFrame, min_share: float = 0.001, min_lift: float = 2.0) -> DataFrame:
    """One row per pattern: its attributes' values (others null), its rows, frauds, fraud rate and lift.

    A pattern has at least one fraud, at least ``min_share`` of all rows, and a fraud rate of at least
    ``min_lift`` times the overall one.  Reaching a limit is enough; limits are compared exactly.
    """
    spark = table.sparkSession
    work = new_run_dir(spark, "risk_patterns")
    texts = {c: F.col(c).cast("string") for c in ATTRIBUTES if c != "amount_category"}
    texts["amount_category"] = amount_category(F.col("amount_inr").cast("double"))
    rows = table.select(*[texts[c].alias(c) for c in ATTRIBUTES], F.coalesce("fraud_flag", F.lit(False)).alias("is_fraud"))
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_fraud").alias("frauds")).first()
    share, lift = Fraction(str(min_share)), Fraction(str(min_lift))
    least = max(1, math.ceil(share * total["n"]))
    least_frauds = max(1, math.ceil(lift * total["frauds"] * least / max(total["n"], 1)))
    frequent = (F.col("n") >= least) & (F.col("frauds") >= least_frauds)

    value = F.explode(F.array(*[F.struct(F.lit(i).alias("attribute"), F.col(c).alias("value")) for i, c in enumerate(ATTRIBUTES)]))
    values = _counts(rows.select("is_fraud", value.alias("v")).select("is_fraud", "v.*").where("value is not null"), "attribute", "value")
    number = F.row_number().over(Window.orderBy("attribute", "value")).cast("bigint")  # few rows, see above
    values = stage(values.where(frequent).withColumn("pattern", number), f"{work}/values")
    if values.count() > LAST:
        raise ValueError(f"min_share {min_share} leaves more than {LAST} values")

    for i, c in enumerate(ATTRIBUTES):
        known = values.where(F.col("attribute") == i).select(F.col("value").alias(c), F.col("pattern").alias(f"code_{i}"))
        rows = rows.join(F.broadcast(known), c, "left")
    coded = rows.select(F.array_compact(F.array(*[f"code_{i}" for i in range(len(ATTRIBUTES))])).alias("codes"), "is_fraud")
    coded = stage(coded, f"{work}/coded")
    longer = lambda length: coded.select("is_fraud", F.explode(_longer(F.col("codes"), F.lit(1), length)).alias("pattern"))
    pairs = stage(_counts(longer(2), "pattern").where(frequent), f"{work}/pairs")

    triples, key = longer(3), F.col("pattern")
    first, second, third = F.shiftright(key, 2 * BITS), F.shiftright(key, BITS).bitwiseAND(LAST), key.bitwiseAND(LAST)
    for a, b in ((first, second), (second, third), (first, third)):
        triples = triples.withColumn("pair", F.shiftleft(a, BITS) + b).join(F.broadcast(pairs.select(key.alias("pair"))), "pair", "left_semi")
    triples = _counts(triples, "pattern").where(frequent)

    # frauds / n >= lift * all frauds / all rows, in whole numbers
    whole = lambda c: F.col(c).cast("decimal(38,0)")
    lifted = whole("frauds") * F.lit(total["n"] * lift.denominator) >= whole("n") * F.lit(total["frauds"] * lift.numerator)
    found = values.select("pattern", "n", "frauds").unionByName(pairs).unionByName(triples).where(lifted)
    parts = found.withColumn("part", F.explode(F.filter(F.array(first, second, third), lambda x: x > 0)))
    named = parts.join(F.broadcast(values.select(key.alias("part"), "attribute", "value")), "part").groupBy("pattern", "n", "frauds")
    out = named.agg(*[F.max(F.when(F.col("attribute") == i, F.col("value"))).alias(c) for i, c in enumerate(ATTRIBUTES)])
    rate = F.col("frauds") / F.col("n") * 100
    overall = total["frauds"] / total["n"] * 100 if total["frauds"] else None
    return out.select(
        *[F.col(c).cast("int") if c == "hour_of_day" else F.col(c) for c in ATTRIBUTES],
        F.col("n").alias("transaction_count"),
        F.col("frauds").alias("fraud_count"),
        rate.alias("fraud_rate"),
        (rate / F.lit(overall).cast("double")).alias("lift"),
    )
