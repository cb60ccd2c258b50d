"""Mixing of document sources to target weights by Pareto order sampling."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.llm.storage import stored
from quillspark.llm.words import WORD

#: The place of a document in its source's order has so many bits, searched so many at a time.
KEY_BITS, DIGIT_BITS = 48, 12


def cycle_weights(sources: list[str | None], weights: tuple[float, ...] = (5, 2, 1)) -> list[float]:
    """Weights that repeat over the sources in the given order."""
    return [float(weights[i % len(weights)]) for i in range(len(sources))]


def target_sizes(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """``total`` shared out by weight, with no share over ``most`` times its source's size; what is
    cut off is shared out again among the others."""
    target, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    left = min(total, most * float(sizes.sum()))
    while open_.any():
        share = left * weights / max(weights[open_].sum(), 1e-300)
        over = open_ & (share > most * sizes)
        if not over.any():
            target[open_] = share[open_]
            break
        target[over] = most * sizes[over]
        left -= target[over].sum()
        open_ &= ~over
    return target


def expected_copies(words: np.ndarray, weights: np.ndarray, target: float, most: float) -> np.ndarray:
    """Copies in proportion to ``weights``, at most ``most``, that make ``target`` words in all."""
    if target >= most * words.sum():
        return np.full(len(words), most)
    low, high = 0.0, most / weights.min()
    for _ in range(100):
        middle = (low + high) / 2
        if words @ np.minimum(most, middle * weights) < target:
            low = middle
        else:
            high = middle
    return np.minimum(most, low * weights)


def mix_sources(docs: DataFrame, weigh: Callable[[list], list[float]] = cycle_weights,
                total_share: float = 1.0, most_copies: int = 3, length_preference: float = 0.1,
                seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source", keep: list[str] | None = None) -> DataFrame:
    """How often each document goes into a mix of ``total_share`` times all words.

    ``weigh`` gives the weight of each source, from their names by code point, null last. A source
    gets its share of the words by weight, at most ``most_copies`` times its own; the excess goes to
    the others. A document's expected copies rise slightly with its length (the power
    ``length_preference``). Their whole part is certain. The rest is the chance of one more copy:
    documents are ranked by random odds divided by the odds of that chance, and the first ones are
    taken until the source has its words; a few documents of fitting size close the gap.

    Returns ``keep`` columns (the id by default), size, source_size, target, copies and taken
    (copies times size); these replace kept columns of their names. Random numbers come from the id and the text, so reruns agree and equal
    rows are taken alike. Texts that are null or have no words have size 0 and no copies. What
    comes to the driver is a few numbers per source, bounded like the list of weights.
    """
    spark = docs.sparkSession
    results = ("size", "source_size", "target", "copies", "taken")
    kept = [c for c in ([id_col] if keep is None else keep) if c not in results]
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 11)
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    sized = stored(docs.select(
        F.struct(*kept).alias("_row"), F.col(source_col).cast("string").alias("_source"),
        size.alias("_size"), ((hashed + 0.5) / F.lit(2.0**53)).alias("_u")), "mixing")
    level = F.when(F.col("_size") > 0, F.floor(F.log2("_size"))).otherwise(-1).cast("int")
    sized = sized.withColumns({"_level": level})

    found = sized.groupBy("_source", "_level").agg(F.sum("_size").alias("words")).collect()
    names = sorted({r["_source"] for r in found}, key=lambda s: (s is None, s or ""))
    sizes = np.array([sum(r.words for r in found if r["_source"] == s) for s in names], float)
    targets = target_sizes(sizes, np.array(weigh(names), float), total_share * sizes.sum(), most_copies)
    plan, rest = [], np.zeros(len(names))
    for i, source in enumerate(names):
        rows = [r for r in found if r["_source"] == source and r["_level"] >= 0]
        words = np.array([r.words for r in rows], float)
        preference = 2.0 ** (length_preference * np.array([r["_level"] for r in rows]))
        copies = expected_copies(words, preference, targets[i], most_copies) if rows else []
        rest[i] = targets[i] - sum(math.floor(c) * w for c, w in zip(copies, words))
        plan += [(i, source, r["_level"], math.floor(c), float(c - math.floor(c)))
                 for r, c in zip(rows, copies)]
        plan.append((i, source, -1, 0, 0.0))
    chances = spark.createDataFrame(plan, "_i int, _s string, _l int, _whole int, _chance double")
    odds = F.col("_u") / (1 - F.col("_u")) * (1 - F.col("_chance")) / F.col("_chance")
    ranked = (sized.join(F.broadcast(chances), F.col("_source").eqNullSafe(F.col("_s"))
                         & (F.col("_level") == F.col("_l")))
              .withColumn("_key", F.when(F.col("_chance") > 0, F.least(
                  F.floor(odds / (1 + odds) * 2.0**KEY_BITS), F.lit(2**KEY_BITS - 1)))))

    last, missing = _last_keys(ranked, rest)
    closing = _closing_keys(ranked, last, missing, 0.001 * targets)
    choice = spark.createDataFrame(
        [(i, int(last[i]), closing[i], float(targets[i]), int(sizes[i])) for i in range(len(names))],
        "_i int, _last long, _closing array<long>, target double, source_size long")
    more = F.coalesce((F.col("_key") < F.col("_last")) | F.array_contains("_closing", F.col("_key")),
                      F.lit(False)).cast("int")
    return (ranked.join(F.broadcast(choice), "_i")
            .withColumn("copies", F.col("_whole") + more)
            .select("_row.*", F.col("_size").alias("size"), "source_size", "target", "copies",
                    (F.col("copies") * F.col("_size")).alias("taken")))


def _numbered(spark, values: np.ndarray, name: str) -> DataFrame:
    """A small table with one value for each source."""
    return F.broadcast(spark.createDataFrame([(i, int(v)) for i, v in enumerate(values)],
                                             f"_i int, {name} long"))


def _last_keys(ranked: DataFrame, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each source the key below which documents have at most ``rest`` words, and the words
    then missing. The key is found digit by digit from sums, without sorting any source."""
    prefix, missing = np.zeros(len(rest), np.int64), rest.copy()
    for low in range(KEY_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        digit = F.shiftright("_key", low).bitwiseAND(2**DIGIT_BITS - 1)
        sums = (ranked.join(_numbered(ranked.sparkSession, prefix, "_prefix"), "_i")
                .filter(F.shiftright("_key", low + DIGIT_BITS) == F.col("_prefix"))
                .groupBy("_i", digit.alias("digit")).agg(F.sum("_size").alias("words"))
                .toPandas())
        prefix <<= DIGIT_BITS
        for i in range(len(rest)):
            own = sums[sums["_i"] == i].sort_values("digit")
            reached = np.cumsum(own["words"].to_numpy(float))
            n = int(np.searchsorted(reached, missing[i], side="right"))
            missing[i] -= reached[n - 1] if n else 0
            prefix[i] += int(own["digit"].iloc[n]) if n < len(own) else 2**DIGIT_BITS - 1
    return prefix, missing


def _closing_keys(ranked: DataFrame, last: np.ndarray, missing: np.ndarray,
                  enough: np.ndarray) -> list[list[int]]:
    """For each source the keys of further documents that fill its missing words.

    Each time, the largest document within what is missing is taken, or else the smallest one, as
    long as a source misses more words than ``enough`` and a document brings it nearer to its target.
    """
    chosen: list[list[int]] = [[] for _ in last]
    open_ = {i for i in range(len(last)) if missing[i] > enough[i]}
    off = F.abs(F.col("_size") - F.col("_missing"))
    while open_:
        state = ranked.sparkSession.createDataFrame(
            [(i, int(last[i]), float(missing[i]), chosen[i]) for i in sorted(open_)],
            "_i int, _last long, _missing double, _chosen array<long>")
        best = (ranked.join(F.broadcast(state), "_i")
                .filter((F.col("_key") >= F.col("_last")) & (off < F.col("_missing"))
                        & ~F.array_contains("_chosen", F.col("_key")))
                .groupBy("_i").agg(F.min(F.struct(F.col("_size") > F.col("_missing"), off, "_key", "_size"))
                     .alias("best"))
                .collect())
        for r in best:
            chosen[r["_i"]].append(r["best"]["_key"])
            missing[r["_i"]] -= r["best"]["_size"]
        open_ = {r["_i"] for r in best if missing[r["_i"]] > enough[r["_i"]]}
    return chosen
