"""Mix sources to target weights by subset-sum budget fitting.

A source's target is a number of words.  Its documents are taken whole as
often as the target holds all of them; for the rest of the budget, documents
are counted by exact length and the fitting chooses how many of each length to
take: first the same share of every length, with parts of documents rounded by
seeded draws, then, for the last few documents' worth of words,
bounded-knapsack dynamic programming over the remaining documents.  Which
documents of a length are taken is a seeded choice too, so reruns agree.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from widecell.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
KNAPSACK_WORDS = 1 << 16
KNAPSACK_DOCUMENTS = 8
RANKED_TOGETHER = 50_000


def source_targets(
    sizes: dict[str | None, int], weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0
) -> dict[str | None, float]:
    """Words that each source should give.

    Sources are ordered by code point, null last, and take ``weights`` in turn.  They divide ``share`` times all
    words by weight.  No target exceeds ``most`` times its source's size; the excess is divided again among the
    others by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, targets = share * sum(sizes.values()), set(order), dict.fromkeys(order, 0.0)
    while free:
        unit = left / sum(weight[s] for s in order if s in free)
        full = [s for s in order if s in free and unit * weight[s] > most * sizes[s]]
        for s in full or sorted(free, key=order.index):
            targets[s] = most * sizes[s] if full else unit * weight[s]
            left -= targets[s]
            free.remove(s)
    return targets


def fit_budget(counts: dict[int, int], budget: int, seed: int = 0) -> dict[int, int]:
    """How many documents of each length to take so that their lengths sum to ``budget`` or as near as they can.

    ``counts`` says how many documents of each length there are.  All lengths give about the same share.  The knapsack
    gets the words of a few average documents, and more only while it misses the budget.
    """
    counts = {length: counts[length] for length in sorted(counts, reverse=True) if length}
    total = sum(length * n for length, n in counts.items())
    if budget <= 0 or not total:
        return {}
    budget = min(budget, total)
    most = min(budget, KNAPSACK_WORDS)
    spares = [min(most, KNAPSACK_DOCUMENTS * total // sum(counts.values()))]
    while spares[-1] < most:
        spares.append(min(most, 2 * spares[-1]))
    best, least = {}, budget + 1
    for spare in [*spares, None]:
        draws = random.Random(seed)
        # Where documents are too long for the knapsack to combine, the longest ones first may come nearer.
        share = _longest_first(counts, budget) if spare is None else _even_share(counts, budget - spare, draws)
        taken = _fill(counts, share, budget, draws)
        missed = abs(budget - sum(length * n for length, n in taken.items()))
        if missed < least:
            best, least = taken, missed
        if not least:
            break
    return {length: n for length, n in best.items() if n}


def _even_share(counts: dict[int, int], budget: int, draws: random.Random) -> dict[int, int]:
    """The same share of every length, longest first, for ``budget`` words at most.

    What rounding adds or leaves out at one length is owed to the next, so neighbouring lengths make up for it.
    """
    left, total, owed, taken = budget, sum(length * n for length, n in counts.items()), 0.0, {}
    for length, n in counts.items():
        owed += n * left / total
        taken[length] = max(0, min(n, left // length, math.floor(owed + draws.random())))
        owed = max(-1.0, min(1.0, owed - taken[length]))
        left -= length * taken[length]
        total -= length * n
    return taken


def _longest_first(counts: dict[int, int], budget: int) -> dict[int, int]:
    """The whole documents in every length's share, then the longest ones until the knapsack can do the rest."""
    total = sum(length * n for length, n in counts.items())
    taken = {length: n * budget // total for length, n in counts.items()}
    left = budget - sum(length * n for length, n in taken.items())
    for length in taken:
        if left <= KNAPSACK_WORDS:
            break
        more = min(counts[length] - taken[length], (left - KNAPSACK_WORDS // 2) // length)
        taken[length] += more
        left -= length * more
    return taken


def _fill(counts: dict[int, int], taken: dict[int, int], budget: int, draws: random.Random) -> dict[int, int]:
    """Add documents to ``taken`` until its words are as near to ``budget`` as they can be."""
    left = budget - sum(length * n for length, n in taken.items())
    # Bounded knapsack: bit s of a row says that the items so far can sum to s; counts go in as powers of two.
    # Taking nothing misses the budget by `left`, so sums up to twice that are worth a look.
    items, rows = [], [1]
    mask = (1 << 2 * left + 1) - 1
    for length in draws.sample(list(taken), len(taken)):
        spare, n = min(counts[length] - taken[length], 2 * left // length), 1
        while spare > 0 and not rows[-1] >> left & 1:
            n = min(n, spare)
            items.append((length, n))
            rows.append((rows[-1] | rows[-1] << length * n) & mask)
            spare, n = spare - n, 2 * n
    below = (rows[-1] & (1 << left + 1) - 1).bit_length() - 1
    above = rows[-1] >> left
    above = left + (above & -above).bit_length() - 1 if above else 2 * left + 1
    reached = below if left - below <= above - left else above
    for (length, n), before in zip(reversed(items), reversed(rows[:-1])):
        if not before >> reached & 1:
            taken[length] += n
            reached -= length * n
    return taken


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Choose how often each document goes into a mix whose sources have the sizes of :func:`source_targets`.

    Returns one row per input row: the id, ``size`` (words of its text), ``source_size`` and ``target`` (of its
    source), ``times`` (how often the mix takes it, ``most`` at most) and ``taken`` (the words this gives).

    A null text has size 0, and a null source is a source of its own.  Rows that repeat an id are documents of
    their own.  A source without words gives nothing, and an empty table gives no row.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_column)).alias("draw"),
    ).checkpoint()
    counts = rows.groupBy("source", "size").agg(F.count("*").alias("n"))
    words = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()
    targets = source_targets({r.source: r.words for r in words}, weights, share, most)

    def fit_source(group: pd.DataFrame) -> pd.DataFrame:
        source = group["source"].iloc[0]
        lengths = dict(zip(group["size"].tolist(), group["n"].tolist()))
        words = sum(size * n for size, n in lengths.items())
        target = targets[None if pd.isna(source) else source]
        times = min(most, int(target // words)) if words else 0
        more = fit_budget(lengths, round(target - times * words), seed) if times < most else {}
        return group.assign(
            source_size=words, target=target, every=times, more=[more.get(size, 0) for size in group["size"]]
        )

    plan = counts.groupBy("source").applyInPandas(
        fit_source, "source string, size long, n long, source_size long, target double, every int, more long"
    )
    return _choose(rows, plan).select(
        F.col("id").alias(id_column), "size", "source_size", "target", "times", (F.col("times") * F.col("size")).alias("taken")
    )


def _choose(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Take the first ``more`` documents of every source and length in the order of their draw.

    Large groups are cut into parts by their draw; a document's rank is the size of the parts before its own plus
    its rank inside, so no task ranks more than about ``RANKED_TOGETHER`` documents.
    """
    plan = plan.withColumnsRenamed({"source": "plan_source", "size": "plan_size"})
    planned = rows.join(
        plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("size") == F.col("plan_size"))
    ).withColumn("part", F.pmod("draw", F.ceil(F.col("n") / RANKED_TOGETHER)))
    group = ["source", "size"]
    before = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = planned.groupBy(*group, "part").agg(F.count("*").alias("in_part"))
    parts = parts.select(
        F.col("source").alias("part_source"),
        F.col("size").alias("part_size"),
        F.col("part").alias("part_number"),
        F.coalesce(F.sum("in_part").over(before), F.lit(0)).alias("earlier"),
    )
    rank = F.row_number().over(Window.partitionBy(*group, "part").orderBy("draw", "id"))
    ranked = planned.withColumn("rank", rank).join(
        parts,
        F.col("source").eqNullSafe(F.col("part_source"))
        & (F.col("size") == F.col("part_size"))
        & (F.col("part") == F.col("part_number")),
    )
    chosen = (F.col("earlier") + F.col("rank") <= F.col("more")).cast("int")
    return ranked.withColumn("times", (F.col("every") + chosen).cast("long"))
