"""The trie of conversation beginnings: which first turns conversations share, and what sharing saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillspark.llm.storage import stored

#: Cells of one row of the count-min sketch: eight for each prefix, up to 8 MB of bits.
CELLS_PER_PREFIX, MAX_CELLS = 8, 2**26
#: Cells that are merged together, and prefixes that a task gathers before it sends their cells.
BLOCK, GATHER = 2**16, 2**20
#: Nodes with more than one of this many rows are joined by broadcast; there are fewer of them than this.
HOT = 10_000

NODE = ["one", "two"]


def _steps(turns: DataFrame, others: DataFrame | None) -> DataFrame:
    """One row per prefix: its conversation, depth, 128-bit digest (one, two) and that of the prefix
    before it, the size of its last text, and whether the conversation ends there. Only digests of the
    turns are shuffled. The digest of a prefix is the exclusive or of its turns' digests with their places."""
    ids = turns.select("conv_id")
    if others is not None:
        ids = ids.unionByName(others)
    starts = ids.distinct().select("conv_id", F.lit(False).alias("said"), F.lit(None).cast("long").alias("turn"),
                                   F.lit("").alias("role"), F.lit(0).cast("long").alias("size"),
                                   *[F.lit(0).cast("long").alias(c) for c in NODE])
    path = Window.partitionBy("conv_id").orderBy("said", "turn", "role", *NODE)
    digest = lambda seed: F.when(F.col("said"), F.xxhash64(F.lit(seed), "depth", *NODE)).otherwise(F.lit(0))
    return (starts.unionByName(turns).withColumn("depth", F.row_number().over(path) - 1)
            .select("conv_id", "depth", "size", F.lead("depth").over(path).isNull().alias("last"),
                    F.bit_xor(digest(1)).over(path).alias("one"), F.bit_xor(digest(2)).over(path).alias("two"),
                    F.bit_xor(digest(1)).over(path.rowsBetween(Window.unboundedPreceding, -1)).alias("one_before"),
                    F.bit_xor(digest(2)).over(path.rowsBetween(Window.unboundedPreceding, -1)).alias("two_before")))


def _used_cells(cells: int):
    """Function of a task: the cells that its prefixes use, those used again twice, by block."""
    def send(keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for row, key in enumerate(np.concatenate(keys, axis=1)):
            used = np.sort(key & np.uint64(cells - 1))
            used = used[np.concatenate(([True, True], used[2:] != used[:-2]))[:len(used)]]
            blocks, first = np.unique(used // np.uint64(BLOCK), return_index=True)
            places = np.split((used % np.uint64(BLOCK)).astype(np.uint16), first[1:])
            yield pa.RecordBatch.from_pydict({"row": pa.array([row] * len(blocks), pa.int32()),
                                              "block": pa.array(blocks.astype(np.int32)),
                                              "places": pa.array([p.tobytes() for p in places], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, held = [], 0
        for batch in batches:
            if len(batch):
                keys.append(np.stack([batch[c].to_numpy().view(np.uint64) for c in NODE]))
                held += len(batch)
            if held >= GATHER:
                yield from send(keys)
                keys, held = [], 0
        if held:
            yield from send(keys)
    return run


def _merge_cells(key: tuple[int, ...], parts: pd.DataFrame) -> pd.DataFrame:
    """Bits of the cells of one block that hold two prefixes or more."""
    counts = np.zeros(BLOCK, np.int64)
    for places in parts["places"]:
        counts += np.bincount(np.frombuffer(places, np.uint16), minlength=BLOCK)
    return pd.DataFrame({"row": [key[0]], "block": [key[1]], "bits": [np.packbits(counts > 1).tobytes()]})


def _screen(steps: DataFrame):
    """Function of two digest columns: true where the count-min estimate is one, which proves that no
    other conversation has the prefix.

    Of each cell only "one" or "more" matters, so a bit holds it. The sketch has a size that never
    exceeds 2 * ``MAX_CELLS`` bits; with more prefixes it proves fewer of them single, and the others
    are grouped exactly.
    """
    wanted = CELLS_PER_PREFIX * max(steps.count(), BLOCK // CELLS_PER_PREFIX)
    cells = min(MAX_CELLS, 1 << (wanted - 1).bit_length())
    blocks = (steps.select(*NODE).mapInArrow(_used_cells(cells), "row int, block int, places binary")
              .groupBy("row", "block").applyInPandas(_merge_cells, "row int, block int, bits binary"))
    sketch = np.zeros((len(NODE), cells // BLOCK, BLOCK // 8), np.uint8)
    for row, block, bits in blocks.collect():
        sketch[row, block] = np.frombuffer(bits, np.uint8)
    shared = steps.sparkSession.sparkContext.broadcast(sketch.reshape(len(NODE), -1))

    @F.pandas_udf("boolean")
    def single(one: pd.Series, two: pd.Series) -> pd.Series:
        found = np.zeros(len(one), bool)
        for bits, key in zip(shared.value, (one, two)):
            cell = key.to_numpy(np.int64).view(np.uint64) & np.uint64(cells - 1)
            found |= (bits[cell >> np.uint64(3)] >> (np.uint64(7) - (cell & np.uint64(7))).astype(np.uint8)) & 1 == 0
        return pd.Series(found)
    return single


def _with_nodes(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """``rows`` with their node's columns. Each row is counted in its node's n_convs, so fewer than
    ``HOT`` nodes have more than one of ``HOT`` rows; these are broadcast, the others shuffled."""
    total = nodes.agg(F.coalesce(F.sum("n_convs"), F.lit(0))).head()[0]
    is_hot = F.col("n_convs") * HOT > total
    hot = nodes.filter(is_hot)
    return (rows.join(F.broadcast(hot), NODE)
            .unionByName(rows.join(F.broadcast(hot.select(*NODE)), NODE, "left_anti")
                         .join(nodes.filter(~is_hot), NODE)))


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which come in order; only the digest's state is held."""
    node, digest = None, None
    row = lambda: pa.RecordBatch.from_pydict({"one": [node[0]], "two": [node[1]], "ends": [digest.hexdigest()]})
    for batch in batches:
        if not len(batch):
            continue
        one, two, ids = (batch[c].to_numpy() for c in (*NODE, "conv_id"))
        starts = np.concatenate(([0], np.flatnonzero((one[1:] != one[:-1]) | (two[1:] != two[:-1])) + 1, [len(one)]))
        for start, end in zip(starts[:-1], starts[1:]):
            text = ",".join(map(str, ids[start:end].tolist())).encode()
            if node == (one[start], two[start]):
                digest.update(b"," + text)
                continue
            if node:
                yield row()
            node, digest = (one[start], two[start]), hashlib.sha256(text)
    if node:
        yield row()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                size: Column | None = None) -> DataFrame:
    """The nodes of the trie of conversations, one for each distinct sequence of first turns.

    A node's members are the conversations that start with its turns; the root has none and all are its
    members. A node is named by its smallest member and its depth: its turns are the first ``depth`` ones
    of conversation ``conv_id``. Columns: conv_id, depth, parent_conv_id (null for the root), n_convs,
    n_children, n_leaves (nodes without children below it, itself included), saved_tokens (what storing
    each node of its subtree once saves: (n_convs - 1) times the size of the last text, summed) and
    ends_sha256 (digest of the ids of the members that end there, ascending, split by commas).
    ``size`` measures a text, by default in characters.

    Turns are ordered by ``turn_col``, null first, ties by role and digest. Null roles and texts are
    empty, repeated rows are turns of their own, rows with a null id are left out. ``conversations`` may
    name further ids, for conversations without turns. No conversation gives no node.

    Most prefixes belong to one conversation. A count-min sketch proves that for nearly all of them, and
    their nodes are written where they are read. Only the others are shuffled: sums over a node's members
    give what its subtree holds, since each member carries the sums of its own path.
    """
    text, role = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.col(role_col), F.lit(""))
    known = turns.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.lit(True).alias("said"),
        F.col(turn_col).cast("long").alias("turn"), role.alias("role"),
        F.coalesce(F.length(text) if size is None else size, F.lit(0)).cast("long").alias("size"),
        *[F.xxhash64(F.lit(seed), role, text).alias(c) for seed, c in enumerate(NODE, 1)])
    others = conversations and conversations.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"))
    steps = stored(_steps(known, others), "prefixes")
    single = _screen(steps)
    screened = steps.withColumns({
        "alone": single(*NODE), "follows_alone": (F.col("depth") > 0) & single(
            *[F.coalesce(f"{c}_before", F.lit(0)) for c in NODE])})
    is_tail = F.col("alone") & F.col("follows_alone")
    number = lambda c: F.col(c).cast("long") if isinstance(c, str) else c.cast("long")
    own_id, none = F.sha2(F.col("conv_id").cast("string"), 256), F.sha2(F.lit(""), 256)
    tails = screened.filter(is_tail).select(
        "conv_id", number("depth").alias("depth"), F.col("conv_id").alias("parent_conv_id"),
        F.lit(1).cast("long").alias("n_convs"), number(~F.col("last")).alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"), F.lit(0).cast("long").alias("saved_tokens"),
        F.when(F.col("last"), own_id).otherwise(none).alias("ends_sha256"))

    rows = stored(screened.filter(~is_tail).select("conv_id", "depth", "size", "last", *NODE), "shared-prefixes")
    nodes = stored(rows.groupBy(*NODE).agg(F.min("conv_id").alias("first"), F.count("*").alias("n_convs"),
                                           F.count_if("last").alias("n_ends"),
                                           F.min(F.when(F.col("last"), F.col("conv_id"))).alias("first_end")), "nodes")
    # Each node has one member that stands for it, its first: it counts the node once in all sums. Steps
    # that are missing between these rows are tails, which stand for themselves.
    down = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    stands = F.col("first") == F.col("conv_id")
    child = (F.when(F.col("last"), False).when(F.lag("depth").over(down) == F.col("depth") + 1, F.lag(stands).over(down))
             .otherwise(True))
    parent = (F.when(F.col("depth") == 0, None)
              .when(F.lead("depth").over(down) == F.col("depth") - 1, F.lead("first").over(down))
              .otherwise(F.col("conv_id")))
    leaf = F.when(F.col("last"), stands & (F.col("n_ends") == F.col("n_convs"))).otherwise(True)
    members = _with_nodes(rows, nodes).select(
        *NODE, "depth", parent.alias("parent"), number(child).alias("child"),
        number(F.first(leaf).over(down)).alias("leaf"),
        F.sum(F.when(stands, F.lit(0)).otherwise(F.col("size"))).over(down).alias("saved"))
    sums = members.groupBy(*NODE).agg(
        F.min("depth").alias("depth"), F.max("parent").alias("parent_conv_id"), F.sum("child").alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    # Many copies of a conversation end in one node. Their ids pass through one task, in order and unheld.
    several = nodes.filter("n_ends > 1").select(*NODE, "n_ends", "n_convs")
    ends = (_with_nodes(rows.filter("last").select("conv_id", *NODE), several).select(*NODE, "conv_id")
            .repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
            .mapInArrow(_digest_ids, "one long, two long, ends string"))
    digest = F.coalesce("ends", F.when(F.col("n_ends") == 1, F.sha2(F.col("first_end").cast("string"), 256)), none)
    return (sums.join(nodes, NODE).join(ends, NODE, "left")
            .select(F.col("first").alias("conv_id"), number("depth").alias("depth"), "parent_conv_id", "n_convs",
                    "n_children", "n_leaves", "saved_tokens", digest.alias("ends_sha256"))
            .unionByName(tails))
