"""Near-duplicate documents by b-bit MinHash, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from quillspark.llm.arrow import give_back, text_slices, with_columns
from quillspark.llm.graph import components
from quillspark.llm.storage import stored
from quillspark.llm.words import combine, mix, word_hashes

#: Minima a signature has, bits kept of each, and minima that a band joins. Two sets of similarity
#: 0.8 share one of the 25 bands but for a chance of 5 in 100,000, at 0.85 of 4 in 10 million.
MINIMA, LOW_BITS, BAND_ROWS = 128, 4, 5
#: Estimates are this far below the threshold before a pair is left out: four standard errors.
MARGIN = 0.14
BLOCK_ROWS = 2_000
SLICE_BYTES = 4 << 20

_rng = np.random.default_rng(9)
_FACTORS = _rng.integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SUMMANDS = _rng.integers(0, 2**32, MINIMA, dtype=np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct runs of ``size`` words as sorted hashes, A-Z read as a-z. A text
    with fewer words has them all as one run; one without words has none."""
    for start, end in text_slices(texts, SLICE_BYTES):
        words, first = word_hashes(texts.slice(start, end - start), lower=True)
        runs = words[:max(0, len(words) - size + 1)]
        for i in range(1, size):
            runs = combine(runs, words[i:i + len(runs)])
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            elif b > a:
                run = words[a:a + 1]
                for i in range(a + 1, b):
                    run = combine(run, words[i:i + 1])
                yield mix(run + np.uint64(b - a))
            else:
                yield words[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of a set under each of ``MINIMA`` hash functions."""
    least = np.full(MINIMA, 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(values), 1024):
        hashed = _FACTORS[:, None] * values[None, i:i + 1024] + _SUMMANDS[:, None]
        np.minimum(least, hashed.min(axis=1), out=least)
    return least


def pack(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima (one row per set), bit by bit in 64-bit numbers."""
    bits = (least[:, None, :] >> np.arange(LOW_BITS, dtype=np.uint32)[None, :, None]) & np.uint32(1)
    return np.packbits(bits.astype(np.uint8), axis=-1).view(np.uint64).reshape(len(least), LOW_BITS * MINIMA // 64)


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to others: the share of equal minima, less what different
    minima with equal low bits add to it."""
    differ = (one ^ many).reshape(len(many), LOW_BITS, MINIMA // 64)
    unequal = np.bitwise_count(np.bitwise_or.reduce(differ, axis=1)).sum(axis=1)
    chance = 2.0**-LOW_BITS
    return (1 - unequal / MINIMA - chance) / (1 - chance)


def _signatures(docs: DataFrame, size: int, text_col: str, keep: list[str]) -> DataFrame:
    """``keep`` columns, n_shingles, set_key (a hash of the whole set), bands, packed low bits."""
    def run(batches):
        for batch in batches:
            sizes, keys, least = [], [], []
            for shingles in shingle_sets(batch.column(batch.schema.get_field_index(text_col)), size):
                sizes.append(len(shingles))
                keys.append(mix(shingles).sum(dtype=np.uint64))
                least.append(minima(shingles))
            n = len(sizes)
            least = np.array(least, np.uint32).reshape(n, MINIMA)
            bands = np.arange(MINIMA // BAND_ROWS, dtype=np.uint64)[None, :].repeat(n, axis=0)
            for i in range(BAND_ROWS):
                column = least[:, i:len(bands[0]) * BAND_ROWS:BAND_ROWS] if n else bands
                bands = combine(bands, column.astype(np.uint64))
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x.view(np.int64).ravel()), x.shape[1])
                     .cast(pa.list_(pa.int64())) for x in (bands, pack(least))]
            yield batch, [np.array(sizes, np.int64), np.array(keys, np.uint64).view(np.int64), *lists]

    longs = ArrayType(LongType())
    return with_columns(docs, [StructField("n_shingles", LongType()), StructField("set_key", LongType()),
                               StructField("bands", longs), StructField("low_bits", longs)], run, keep)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """set_key and shingles of the texts in ``_text``."""
    def run(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column(batch.schema.get_field_index("_text")), size))
            keys = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            flat = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
            yield batch, [keys, pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))]

    return with_columns(docs, [StructField("set_key", LongType()),
                               StructField("shingles", ArrayType(LongType()))], run, [])


def spanning_links(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect whatever ``near`` links among the numbers below ``n``.

    ``near(i, others)`` tells which of the others are linked with i. A number that is reached is not
    compared again, so a group of copies takes one comparison each, not one for each pair.
    """
    left, links = np.arange(n), []
    while len(left):
        reached, left = [int(left[0])], left[1:]
        while reached and len(left):
            i = reached.pop()
            hit = near(i, left)
            found = left[hit].tolist()
            links += [(i, j) for j in found]
            reached += found
            left = left[~hit]
    return links


def _by_estimate(low_bits: pa.ListArray, least: float) -> Callable:
    packed = low_bits.flatten().to_numpy().view(np.uint64).reshape(len(low_bits), -1)
    return lambda i, others: estimate(packed[i], packed[others]) >= least


def _by_sets(shingles: pa.ListArray, percent: int) -> Callable:
    sizes, first = shingles.value_lengths().to_numpy(), shingles.offsets.to_numpy()[:-1]
    values, codes = np.unique(shingles.flatten().to_numpy(), return_inverse=True)
    first = first - first[0]
    own = np.zeros(len(values), np.int64)

    def near(i: int, others: np.ndarray) -> np.ndarray:
        mine = codes[first[i]:first[i] + sizes[i]]
        own[mine] = 1
        common = np.add.reduceat(own[codes], first)[others]
        own[mine] = 0
        return 100 * common >= percent * (sizes[i] + sizes[others] - common)

    return near


def _linked(members: DataFrame, data: str, near: Callable[[pa.ListArray], Callable], block_rows: int,
            task_rows: int) -> DataFrame:
    """Links (a, b) that connect what ``near`` links among the set_keys of each ``group``.

    Groups of more than ``block_rows`` are cut into blocks, and every two blocks are searched
    together. A task gets many small groups. Each search returns fewer links than it has rows.
    """
    sizes = stored(members.groupBy("group").agg(F.count("*").alias("n")).filter("n > 1").select(
        "group", "n", F.ceil(F.col("n") / block_rows).cast("int").alias("blocks")), "group-sizes")
    rows = sizes.agg(F.sum(F.col("n") * F.greatest(F.lit(1), F.col("blocks") - 1))).head()[0] or 0
    own = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    spread = (members.join(sizes, "group").withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .filter("own != other or blocks = 1")
              .withColumn("search", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")))
              .select("search", F.pmod("search", F.lit(rows // task_rows + 1)).alias("task"), "set_key", data))

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("search")
        groups, keys = table["search"].to_numpy(), table["set_key"].to_numpy()
        values = table[data].combine_chunks()
        edges = np.concatenate(([0], np.flatnonzero(np.diff(groups)) + 1, [len(groups)]))
        found = [(a + i, a + j) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())
                 for i, j in spanning_links(b - a, near(values.slice(a, b - a)))]
        pairs = keys[np.array(found, np.int64).reshape(-1, 2)]
        give_back()
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return spread.groupBy("task").applyInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups of documents linked by similar texts: ``id_col``, n_shingles, component_id, kept.

    Two documents are linked if their sets of ``shingle_words``-word runs have at least ``percent``
    of their union in common. component_id is the smallest id that links lead to; kept marks the
    document with that id. Documents without words are linked with nothing. Null ids take part,
    but do not name a component unless it has no other id.

    Documents with equal sets are one node from the start, so copies cost nothing further. Nodes that
    share a band are candidates. Estimates from their signatures join them into clusters, and the
    whole sets decide on the links within each cluster.
    """
    docs = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    signed = stored(_signatures(docs, shingle_words, "_text", ["_id"]), "signatures")
    nodes = stored(signed.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("_id").alias("least_id"), F.first("bands").alias("bands"),
        F.first("low_bits").alias("low_bits")), "shingle-sets")

    banded = nodes.select("set_key", F.explode("bands").alias("group"))
    shared = stored(banded.groupBy("group").agg(F.count("*").alias("n")).filter("n > 1").select("group"),
                    "shared-bands")
    members = banded.join(shared, "group").join(nodes.select("set_key", "low_bits"), "set_key")
    least = percent / 100 - MARGIN
    clusters = components(_linked(members, "low_bits", lambda x: _by_estimate(x, least), BLOCK_ROWS, 50_000))
    clustered = stored(clusters.join(nodes.select(F.col("set_key").alias("node"), "least_id"), "node"), "clustered")
    same_id = F.col("_id").eqNullSafe(F.col("least_id"))
    sets = _sets(docs.join(clustered.select("least_id").distinct(), same_id, "left_semi"), shingle_words)
    members = stored(sets.dropDuplicates(["set_key"]).join(
        clustered.select(F.col("node").alias("set_key"), F.col("component").alias("group")), "set_key"), "cluster-sets")
    group = components(_linked(members, "shingles", lambda x: _by_sets(x, percent), BLOCK_ROWS, 2_000))

    named = nodes.select("set_key", "least_id").join(group, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "least_id", F.coalesce("component", "set_key").alias("component"))
    smallest = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    answer = stored(named.join(smallest, "component").select("set_key", "component_id"), "groups")
    found = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("_id"))
    return (signed.select("_id", "n_shingles", "set_key").join(answer, "set_key", "left")
            .select(F.col("_id").alias(id_col), "n_shingles", found.alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))
