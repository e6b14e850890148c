"""Mixing sources: how often each source's documents should be seen, and in what order.

A source's weight is its share of the tokens to the power of an exponent. 1 keeps the natural shares, 0 makes
all sources equal. The exponent is bisected to the most even mix that repeats no source more than allowed, or
to a wanted entropy. Each source is then dealt into blocks, and whole passes over its blocks in ever new
order, the last one cut short, fill its budget.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftlens.llm.storage import stored

#: Blocks of each source; a budget is met to about one part in this number.
BLOCKS = 1024


def _bisect(sizes: list[tuple[float, int]], max_repeats: float, entropy: float | None) -> float:
    """The exponent for sources of these sizes (tokens, number of sources)."""

    def off(power: float) -> bool:
        """Whether the mix is still too even."""
        weight = sum(n * t ** power for t, n in sizes)
        if entropy is None:  # the source with the least share per token is seen once
            once = max(t / t ** power for t, _ in sizes)
            return max(once * t ** power / t for t, _ in sizes) > max_repeats
        return -sum(n * t ** power / weight * math.log(t ** power / weight) for t, n in sizes) > entropy

    low, high = 0.0, 1.0
    if not off(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if off(middle) else (low, middle)
    return high


def source_plan(docs: DataFrame, max_repeats: float = 2.0, entropy: float | None = None) -> DataFrame:
    """``source``, ``tokens``, ``weight`` and ``repeats`` (mean copies of a document) of every source.

    Every document is seen at least once, so the largest sources have ``repeats`` 1. With ``entropy`` (in
    nats), the mix has this entropy where an exponent between 0 and 1 allows it, and ``max_repeats`` is not
    looked at. Tokens are words. A null source is a source of its own; sources without words are seen once.
    """
    words = F.coalesce(F.regexp_count("text", F.lit("[^ \\x09-\\x0D]+")), F.lit(0))
    sources = stored(docs.groupBy("source").agg(F.sum(words.cast("long")).alias("tokens")), "sources")
    # Sizes to three digits: a few thousand rows at most, however many sources there are.
    step = F.pow(10.0, F.greatest(F.floor(F.log10("tokens")) - 2, F.lit(0)))
    sizes = (sources.where("tokens > 0").groupBy(F.floor(F.col("tokens") / step) * step)
             .agg(F.avg("tokens").alias("tokens"), F.count("*").alias("n")).collect())
    power = _bisect([(r["tokens"], r["n"]) for r in sizes], max_repeats, entropy) if sizes else 1.0
    total = sum(r["n"] * r["tokens"] ** power for r in sizes)
    once = max((r["tokens"] ** (1 - power) for r in sizes), default=1.0)
    some = F.col("tokens") > 0
    return sources.select(
        "source", "tokens",
        F.when(some, F.pow("tokens", F.lit(power)) / total).otherwise(0.0).alias("weight"),
        F.when(some, F.greatest(F.lit(1.0), once * F.pow("tokens", F.lit(power - 1)))).otherwise(1.0).alias("repeats"),
    )


def mix_sources(docs: DataFrame, max_repeats: float = 2.0, entropy: float | None = None, seed: int = 17) -> DataFrame:
    """``docs`` with every row repeated as its source's weight asks, and each copy's place in the mix.

    Adds ``copy`` (from 0) and ``mix_order`` (0 to 1, the training order: each source is spread evenly over it,
    pass after pass); columns of these names are replaced. Every row appears once at least; whether it appears
    once more than its source's whole passes depends on its block's place in the last pass.
    """
    docs = docs.drop("copy", "mix_order")
    plan = stored(source_plan(docs, max_repeats, entropy).select(F.col("source").alias("_source"), "repeats"), "plan")
    block = F.pmod(F.xxhash64("doc_id", F.length("text"), F.lit(seed)), F.lit(BLOCKS))

    def place(number: Column) -> Column:
        """Where the row's block comes in a pass: an odd factor and a shift permute the blocks."""
        factor = 2 * F.pmod(F.xxhash64("source", number, F.lit(seed)), F.lit(BLOCKS // 2)) + 1
        shift = F.pmod(F.xxhash64(number, "source", F.lit(seed)), F.lit(BLOCKS))
        return F.pmod(factor * block + shift, F.lit(BLOCKS))

    whole = F.floor("repeats").cast("int")
    last = F.when(place(whole) < F.round((F.col("repeats") - whole) * BLOCKS), 1).otherwise(0)
    copies = F.sequence(F.lit(0), whole + last - 1)
    mixed = docs.join(plan, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("copy", F.explode(copies))
    order = (F.col("copy") + place(F.col("copy")) / BLOCKS) / F.col("repeats")
    return mixed.select(*docs.columns, "copy", F.least(order, F.lit(1.0)).alias("mix_order"))
