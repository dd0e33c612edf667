"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0 (all sources
alike) and 1 (as they come). The exponent is searched so that the mix is as even as asked for
and no source is repeated too often. The weights are then turned into whole passes over a
source's documents and part of one more pass, in blocks that are shuffled one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from marginkit.plans.ranking import rank_in_groups
from marginkit.plans.sizing import materialize

#: Tokens of a block.
BLOCK_TOKENS = 100_000
#: The search cuts its interval into this many parts each time.
PARTS, SEARCHES = 16, 6


def temperature(shares: DataFrame, evenness: float, repeats: float, passes: float) -> float:
    """The exponent for token shares `p`: the largest that keeps the entropy at `evenness` of its
    maximum, or more where a source would otherwise be used over `repeats` times. `passes` is the
    budget as a multiple of all tokens."""
    most = math.log(max(1, shares.count()))

    def statistics(low: float, high: float) -> list:
        tried = F.explode(F.array(*(F.lit(low + (high - low) * k / PARTS) for k in range(PARTS + 1)))).alias("x")
        powers = shares.select("p", tried).select("x", F.log("p").alias("log_p"), F.pow("p", "x").alias("w"), F.pow("p", F.col("x") - 1).alias("use"))
        found = powers.groupBy("x").agg(F.sum("w").alias("total"), F.sum(F.col("w") * F.col("log_p")).alias("logs"), F.max("use").alias("use"))
        return found.select("x", (F.log("total") - F.col("x") * F.col("logs") / F.col("total")).alias("entropy"), (F.col("use") / F.col("total") * passes).alias("repeats")).orderBy("x").collect()

    def search(low_side) -> tuple[float, float]:
        """Where a condition that holds for small exponents ends."""
        low, high = 0.0, 1.0
        for _ in range(SEARCHES):
            held = [low_side(r) for r in statistics(low, high)]
            first = held.index(False) if False in held else PARTS + 1
            if first in (0, PARTS + 1):
                return (low, low) if first == 0 else (high, high)
            low, high = low + (high - low) * (first - 1) / PARTS, low + (high - low) * first / PARTS
        return low, high

    even = search(lambda r: r["entropy"] >= evenness * most - 1e-9)[0]
    return max(even, search(lambda r: r["repeats"] > repeats * (1 + 1e-9))[1])


def order_of(seed: int) -> Column:
    """A document's place in its block, the same wherever it is computed."""
    return F.xxhash64(F.lit(seed), F.col("doc_id"))


def mix_sources(docs: DataFrame, budget: float | None = None, evenness: float = 0.98, repeats: float = 4.0, seed: int = 11) -> DataFrame:
    """Draw documents so that each source gets its weight of `budget` tokens (default: as many as there are).

    Tokens are words between white space. Returns the columns of `docs` plus copy (1 for the first
    pass over a source), block and position; reading a source by copy, block and position is a
    shuffled pass. A document appears once for each pass that takes it, or not at all. A source
    misses its budget by one document at most. Null and empty sources count as one source;
    documents without words cost nothing and are drawn with their block. Existing columns named
    copy, block or position are replaced.
    """
    source = F.coalesce("source", F.lit(""))
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    sized = materialize(docs.select("doc_id", source.alias("source"), words.alias("tokens")))
    totals = sized.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    total = totals.agg(F.sum("tokens")).first()[0] or 0
    budget = total if budget is None else budget
    shares = materialize(totals.withColumn("p", F.col("tokens") / max(1, total)))
    exponent = temperature(shares.where("p > 0"), evenness, repeats, budget / max(1, total))
    weights = shares.where("p > 0").agg(F.sum(F.pow("p", F.lit(exponent)))).first()[0] or 1.0

    passes = F.when(F.col("p") > 0, F.pow("p", F.lit(exponent)) / weights * budget / F.col("tokens")).otherwise(1.0)
    blocks = F.ceil(F.greatest(F.col("tokens"), F.lit(1)) / BLOCK_TOKENS).cast("int")
    plan = materialize(shares.select("source", passes.alias("passes"), blocks.alias("blocks"), ((passes - F.floor(passes)) * F.col("tokens")).alias("rest")))

    # the last pass takes whole blocks in shuffled order, then the first documents of one more block
    block = F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id"), "blocks").cast("int").alias("block")
    placed = materialize(sized.join(plan.select("source", "blocks"), "source").select("source", "tokens", block, order_of(seed).alias("place")))
    shuffled = [F.xxhash64(F.lit(seed + 2), "block").asc(), F.col("block").asc()]
    filled = rank_in_groups(placed.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), ["source"], shuffled, "turn", {"until": "tokens"})
    state = filled.join(plan, "source").select("source", "block", "passes", (F.col("rest") - F.col("until") + F.col("tokens")).alias("room"), "tokens")
    last = state.where("room > 0 and room < tokens").select("source", "block", "room")
    running = F.sum("tokens").over(W.partitionBy("source").orderBy("place"))
    ends = placed.join(last, ["source", "block"]).withColumn("until", running).where(F.col("until") - F.col("tokens") / 2 <= F.col("room")).groupBy("source", "block").agg(F.max("place").alias("end"))
    end = F.when(F.col("room") >= F.greatest("tokens", F.lit(1)), F.lit(2**63 - 1)).otherwise(F.col("end"))
    drawn = materialize(state.join(ends, ["source", "block"], "left").select(F.col("source").alias("own"), F.col("block").alias("own_block"), F.floor("passes").cast("int").alias("whole"), end.alias("end")))

    kept = [c for c in docs.columns if c.lower() not in ("copy", "block", "position")]
    row = F.struct(*(docs[f"`{c}`"] for c in kept)).alias("row")  # apart from the columns used here, whatever their names
    dealt = docs.select(row, "doc_id", order_of(seed).alias("position"), source.alias("own")).join(plan.select(F.col("source").alias("own"), "blocks"), "own").withColumn("own_block", block)
    copies = F.col("whole") + F.coalesce(F.col("position") <= F.col("end"), F.lit(False)).cast("int")
    times = F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")
    return dealt.join(drawn, ["own", "own_block"]).withColumn("copies", copies).where("copies > 0").select("row.*", times, F.col("own_block").alias("block"), "position")
