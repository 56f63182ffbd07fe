"""Mix sources for training at a temperature, within a token budget.

A source with share p of all tokens gets a weight in proportion to p ** a.  At
a = 1 sources keep their shares, at a = 0 all weigh the same.  The exponent is
searched for the most even mixture that repeats no source more often than
allowed, or for one of a wanted entropy.  Each source is dealt into blocks, and
each pass over it takes the blocks in another order until its tokens are used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 200_000
# The exponent is bracketed to 1 / GRID ** ROUNDS.
GRID = 32
ROUNDS = 4


def count_tokens(text: str = "text"):
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def mixing_exponent(sizes: DataFrame, budget_share: float, max_repetition: float | None, entropy: float | None) -> tuple[float, float]:
    """The exponent for ``sizes`` (share of all tokens per source) and the sum of share ** exponent.

    Bisection in GRID steps a round: every round is one aggregation over the
    sources, whatever their number.  With ``entropy`` (in nats) the exponent is
    the largest that reaches it, else the smallest within ``max_repetition``.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        grid = [low + (high - low) * k / GRID for k in range(GRID + 1)]
        sums = [F.sum(F.pow("share", F.lit(a))).alias(f"z{k}") for k, a in enumerate(grid)]
        logs = [F.sum(F.pow("share", F.lit(a)) * F.log("share")).alias(f"e{k}") for k, a in enumerate(grid)]
        row = sizes.agg(F.min("share").alias("least"), *sums, *logs).first()
        if entropy is not None:
            fits = [math.log(row[f"z{k}"]) - a * row[f"e{k}"] / row[f"z{k}"] >= entropy for k, a in enumerate(grid)]
            best = max((k for k, ok in enumerate(fits) if ok), default=0)
            low, high = grid[best], grid[min(best + 1, GRID)]
            found = best
        else:
            fits = [budget_share * row["least"] ** (a - 1) / row[f"z{k}"] <= max_repetition for k, a in enumerate(grid)]
            best = min((k for k, ok in enumerate(fits) if ok), default=GRID)
            low, high = grid[max(best - 1, 0)], grid[best]
            found = best
        if low == high:
            break
    return grid[found], row[f"z{found}"]


def mix_sources(documents: DataFrame, budget_share: float = 1.0, max_repetition: float = 4.0,
                entropy: float | None = None, seed: int = 0) -> DataFrame:
    """A training mixture of documents (doc_id, text, source, ...) of ``budget_share`` times their tokens.

    Returns one row per use of a document, with all its columns and: epoch (0
    for the first use), block, weight (the source's share of the mixture) and
    place, a number from 0 to 1; reading in its order mixes the sources evenly.
    Existing columns of these names are replaced.  Sources get their budgets
    exactly but for parts of one block.  Texts without words hold no tokens
    and are left out; documents without source form a source of their own.
    """
    if not 0 < budget_share <= max_repetition:
        raise ValueError("the budget must be positive and within the allowed repetition of the corpus")
    added = ["epoch", "block", "weight", "place"]
    kept = [c for c in documents.columns if c not in added]
    # The given columns travel in one struct, so no name of theirs can clash.
    rows = documents.select(
        F.struct(*kept).alias("given"), count_tokens().alias("_tokens"),
        F.struct(F.col("source").cast("string").alias("name")).alias("_source"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)).alias("_draw"),
    ).filter("_tokens > 0")
    # Sources are dealt into as many blocks as their tokens need; draws are summed first, so blocks cost no second scan.
    draws = rows.groupBy("_source", "_draw").agg(F.sum("_tokens").alias("tokens")).checkpoint()
    sizes = draws.groupBy("_source").agg(F.sum("tokens").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    sizes = sizes.withColumn("share", F.col("size") / F.lit(float(max(total, 1)))).checkpoint()
    exponent, norm = mixing_exponent(sizes, budget_share, max_repetition, entropy) if total else (1.0, 1.0)
    weight = F.pow("share", F.lit(exponent)) / F.lit(norm)
    sources = sizes.select(
        "_source", weight.alias("weight"), (weight * budget_share / F.col("share")).alias("passes"),
        F.least(F.ceil(F.col("size") / BLOCK_TOKENS), F.lit(1 << 20)).alias("blocks"),
    )
    blocks = (
        draws.join(sources, "_source")
        .groupBy("_source", "weight", "passes", F.pmod("_draw", "blocks").cast("int").alias("block"), "blocks")
        .agg(F.sum("tokens").alias("tokens"))
    )
    # The last, partial pass takes blocks in its own order until the rest of the budget is used.
    turn = lambda epoch: (F.pmod(F.xxhash64("_source", "block", epoch, F.lit(seed + 1)), F.lit(1 << 30)) / (1 << 30))
    full = F.floor("passes").cast("int")
    in_order = Window.partitionBy("_source").orderBy(turn(full), "block")
    before = F.sum("tokens").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("tokens")
    left = (F.col("passes") - full) * F.sum("tokens").over(Window.partitionBy("_source")) - before
    plan = blocks.select("_source", "block", "blocks", "weight", "passes", full.alias("_full"), (left / F.col("tokens")).alias("_part"))
    plan = plan.checkpoint()
    rows = rows.join(sources.select("_source", F.col("blocks").alias("_blocks")), "_source")
    rows = rows.withColumn("block", F.pmod("_draw", "_blocks").cast("int")).join(plan, ["_source", "block"])
    # Of the block that the budget ends in, a share of the documents by hash.
    luck = F.pmod(F.xxhash64("given.doc_id", F.lit(seed + 2)), F.lit(1 << 30)) / (1 << 30)
    uses = F.col("_full") + F.when(luck < F.col("_part"), 1).otherwise(0)
    rows = rows.withColumn("_uses", uses).filter("_uses > 0").withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_uses") - 1)))
    within = (turn(F.col("epoch")) * (F.col("blocks") - 1) + luck) / F.col("blocks")
    place = F.least((F.col("epoch") + within) / F.col("passes"), F.lit(1.0))
    return rows.select(*[F.col("given")[c].alias(c) for c in kept], "epoch", "block", "weight", place.alias("place"))
