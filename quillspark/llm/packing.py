"""Packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from quillspark.llm.arrow import give_back, thrifty
from quillspark.llm.storage import stored
from quillspark.llm.tokens import encoder, read_vocabulary

#: Tokens and pieces that are packed together: more leave less room unused, fewer need less memory.
BLOCK_TOKENS, BLOCK_PIECES = 12_000_000, 1_000_000
#: Most tasks that a round of packing is spread over; each takes many blocks in a large collection.
MAX_TASKS = 10_000
#: Bytes of text that are encoded at once; their ids take several times as much.
ENCODE_BYTES = 2 << 20
ISLANDS, POPULATION, EPOCHS, CHILDREN = 3, 4, 4, 6
#: Documents that the children of an epoch hold together, at least: small blocks get more children.
EPOCH_DOCUMENTS = 5_000
#: Largest shares of its length by which a document may move in the order of best fit.
NOISE = (0, 0.1, 0.5)


def best_fit(lengths: np.ndarray, order: np.ndarray, bins: np.ndarray, room: list[int],
             capacity: int) -> None:
    """Put the documents of ``order``, in turn, where the least room is left over.

    ``bins`` gets each document's bin; ``room`` has each bin's free tokens and grows with new
    bins. Bins are looked up by their room: bit r of ``open_`` is set while a bin has room r.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_ = 0
    for b, r in enumerate(room):
        if r:
            by_room[r].append(b)
            open_ |= 1 << r
    for i, need in zip(order.tolist(), lengths[order].tolist()):
        fits = open_ >> need
        if fits:
            r = need + (fits & -fits).bit_length() - 1
            b = by_room[r].pop()
            if not by_room[r]:
                open_ ^= 1 << r
        else:
            r, b = capacity, len(room)
            room.append(r)
        r -= need
        room[b] = r
        bins[i] = b
        if r:
            by_room[r].append(b)
            open_ |= 1 << r


class Packing:
    """One solution: the bin of each document. Fewer bins are better, then fuller full ones."""

    def __init__(self, bins: np.ndarray, room: np.ndarray, capacity: int):
        self.bins, self.room = bins, room
        fill = 1 - room / capacity
        self.rank = (len(room), -float(fill @ fill))

    @classmethod
    def read(cls, bins: bytes, lengths: np.ndarray, capacity: int) -> Packing:
        """The packing whose ``bins`` were written as 32-bit numbers."""
        bins = np.frombuffer(bins, np.int32).astype(np.int64)
        return cls(bins, capacity - np.bincount(bins, lengths).astype(np.int64), capacity)


def _first(lengths: np.ndarray, capacity: int, rng: np.random.Generator, noise: float) -> Packing:
    """Best fit by falling length, each length changed at random by up to ``noise`` of it."""
    order = np.argsort(-lengths * (1 - noise * rng.random(len(lengths))), kind="stable")
    bins, room = np.empty(len(lengths), np.int64), []
    best_fit(lengths, order, bins, room, capacity)
    return Packing(bins, np.array(room), capacity)


def crossover(a: Packing, b: Packing, lengths: np.ndarray, capacity: int,
              rng: np.random.Generator) -> Packing:
    """A child of ``a`` with whole well-filled bins of ``b``.

    Bins of ``a`` that hold a document of an injected bin are opened, as are a few of its
    emptiest ones, and their other documents go where they fit best.
    """
    good = np.flatnonzero(b.room <= np.median(b.room))
    chosen = np.zeros(len(b.room), bool)
    chosen[rng.choice(good, max(1, len(good) // 10), replace=False)] = True
    injected = chosen[b.bins]
    opened = np.zeros(len(a.room), bool)
    opened[a.bins[injected]] = True
    opened[np.argsort(-a.room)[:1 + len(a.room) // 50]] = True
    stay = ~opened[a.bins]
    number = np.cumsum(~opened) - 1
    bins = np.where(stay, number[a.bins], -1)
    bins[injected] = (np.cumsum(chosen) - 1)[b.bins[injected]] + int((~opened).sum())
    room = [*a.room[~opened].tolist(), *b.room[chosen].tolist()]
    displaced = np.flatnonzero(~stay & ~injected)
    order = np.argsort(-lengths[displaced] * (1 - rng.choice(NOISE) * rng.random(len(displaced))), kind="stable")
    best_fit(lengths, displaced[order], bins, room, capacity)
    return Packing(bins, np.array(room), capacity)


def least_bins(lengths: np.ndarray, capacity: int) -> int:
    """No packing has fewer bins than this."""
    return -(-int(lengths.sum()) // capacity)


def evolve(lengths: np.ndarray, capacity: int, population: list[Packing],
           rng: np.random.Generator) -> list[Packing]:
    """An island's next ``POPULATION`` packings, best first.

    Missing packings are made by best fit in a slightly changed order. Each child replaces the worst
    packing. The search ends early once no packing can have fewer bins.
    """
    least = least_bins(lengths, capacity)
    population = population + [_first(lengths, capacity, rng, rng.choice(NOISE[1:]))
                               for _ in range(POPULATION - len(population))]
    population.sort(key=lambda p: p.rank)
    for _ in range(max(CHILDREN, EPOCH_DOCUMENTS // max(1, len(lengths)))):
        if len(population[0].room) <= least:
            break
        a, b = rng.choice(POPULATION, 2, replace=False)
        population.append(crossover(population[a], population[b], lengths, capacity, rng))
        population.sort(key=lambda p: p.rank)
        population.pop()
    return population


def cut(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document, number, start and length of each piece. Documents over ``capacity`` are cut into
    pieces of that length, behind a first piece with what is left."""
    pieces = -(-sizes // capacity)
    doc = np.repeat(np.arange(len(sizes)), pieces)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = (sizes - 1) % capacity + 1
    start = np.where(number > 0, first[doc] + (number - 1) * capacity, 0)
    return doc, number, start, np.where(number > 0, capacity, first[doc])


def offsets(bins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Place of each piece in its bin, without gaps."""
    order = np.argsort(bins, kind="stable")
    before = np.cumsum(lengths[order]) - lengths[order]
    begins = np.flatnonzero(np.diff(bins[order], prepend=-1))
    out = np.empty(len(lengths), np.int64)
    out[order] = before - np.repeat(before[begins], np.diff(begins, append=len(order)))
    return out


def encode_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int, id_col: str,
                  text_col: str, id_bytes: int) -> DataFrame:
    """The pieces of all documents with their token ids and a number of their own, ``_key``. The
    numbers hold once the rows are written."""
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    schema = StructType([
        StructField(id_col, docs.schema[id_col].dataType), StructField("piece", IntegerType()),
        StructField("start", LongType()), StructField("length", LongType()),
        StructField("token_ids", BinaryType()), StructField("_key", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_key = TaskContext.get().partitionId() << 40
        for batch in batches:
            row = 0
            for counts, found in encoder(shared.value).batches(batch.column(1), True, ENCODE_BYTES):
                ids = np.insert(found, np.cumsum(counts), end_id)
                if len(ids) and int(ids.max()) >> 8 * id_bytes:
                    raise ValueError(f"token id {ids.max()} does not fit into {id_bytes} bytes")
                ids = ids.astype(f"<u{id_bytes}")
                doc, number, start, length = cut(counts + 1, capacity)
                ends = np.concatenate(([0], np.cumsum(length) * id_bytes)).astype(np.int32)
                tokens = pa.Array.from_buffers(pa.binary(), len(length),
                                               [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc + row)), pa.array(number.astype(np.int32)),
                     pa.array(start), pa.array(length), tokens,
                     pa.array(next_key + np.arange(len(doc)))], names=schema.names)
                row += len(counts)
                next_key += len(doc)

    return docs.select(id_col, text_col).mapInArrow(thrifty(run), schema)


def pack_lengths(pieces: DataFrame, capacity: int) -> DataFrame:
    """A sequence and an offset for each of ``pieces`` (_key, length below ``capacity``).

    Blocks are drawn by hash from the whole table, so each has the table's mix of lengths. A block
    starts with one packing by best fit. Where that may have too many sequences, islands evolve
    packings of their own, each in a task: between rounds the best packing of an island replaces the
    worst one of the next. Only keys, lengths and bins move between machines.
    """
    total = pieces.agg(F.sum("length").alias("tokens"), F.count(F.lit(1)).alias("n")).first()
    n_blocks = max(1, -(-(total.tokens or 0) // BLOCK_TOKENS), -(-total.n // BLOCK_PIECES))
    n_tasks = min(n_blocks, MAX_TASKS)
    packings = "block long, island int, place int, excess long, lengths binary, bins binary"

    def rows(block: int, island: int, lengths: np.ndarray, found: list[Packing]) -> dict[str, list]:
        least, n = least_bins(lengths, capacity), len(found)
        return {"block": [block] * n, "island": pa.array([island] * n, pa.int32()),
                "place": pa.array(range(n), pa.int32()), "excess": [len(p.room) - least for p in found],
                "lengths": [lengths.astype(np.int32).tobytes()] * n,
                "bins": [p.bins.astype(np.int32).tobytes() for p in found]}

    def read(table: pa.Table) -> tuple[np.ndarray, list[Packing]]:
        lengths = np.frombuffer(table["lengths"][0].as_py(), np.int32).astype(np.int64)
        return lengths, [Packing.read(b.as_py(), lengths, capacity) for b in table["bins"]]

    def begin(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("_key")
        lengths = table["length"].to_numpy()
        first = _first(lengths, capacity, np.random.default_rng(0), 0)
        return pa.table({**rows(key[0].as_py(), 0, lengths, [first]),
                         "keys": [table["_key"].to_numpy().tobytes()]})

    def live(epoch: int):
        def run(key: tuple, table: pa.Table) -> pa.Table:
            block, island = (k.as_py() for k in key)
            lengths, population = read(table)
            population.sort(key=lambda p: p.rank)
            found = evolve(lengths, capacity, population, np.random.default_rng([block, island, epoch]))
            return pa.table(rows(block, island, lengths, found))
        return run

    def finish(key: tuple, table: pa.Table) -> pa.Table:
        lengths, found = read(table)
        best = min(found, key=lambda p: p.rank)
        keys = np.frombuffer(table["keys"].drop_null()[0].as_py(), np.int64)
        give_back()
        return pa.table({"_key": keys, "sequence_id": (key[0].as_py() << 32) + best.bins,
                         "offset": offsets(best.bins, lengths)})

    blocks = stored(pieces.withColumn("block", F.pmod(F.xxhash64("_key"), F.lit(n_blocks)))
                    .repartition(n_tasks, "block").groupBy("block")
                    .applyInArrow(begin, packings + ", keys binary"), "packing-blocks")
    islands = (blocks.filter("excess > 0").drop("keys")
               .withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))))
    for epoch in range(EPOCHS):
        if islands.groupBy("block").agg(F.min("excess").alias("excess")).filter("excess > 0").isEmpty():
            break
        if epoch:
            elite = islands.filter("place = 0").withColumn("island", (F.col("island") + 1) % ISLANDS)
            islands = islands.filter(F.col("place") < POPULATION - 1).unionByName(elite)
        islands = stored(islands.repartition(n_tasks * ISLANDS, "block", "island").groupBy("block", "island")
                         .applyInArrow(live(epoch), packings), "packing-islands")
    return (blocks.unionByName(islands.filter("place = 0"), allowMissingColumns=True)
            .repartition(n_tasks, "block").groupBy("block")
            .applyInArrow(finish, "_key long, sequence_id long, offset long"))


def pack_documents(docs: DataFrame, vocabulary_path: str, capacity: int = 1024, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text",
                   digest: Callable[[str], Column] | None = None, id_bytes: int = 4) -> DataFrame:
    """Training sequences of at most ``capacity`` tokens, as one row for each piece of a document.

    A document is its text's token ids and ``end_id``; a null or empty text is ``end_id`` alone.
    Documents are packed with others from the whole table, however it is laid out. Repeated rows are
    packed as often as they occur. Columns: ``id_col``, piece (from 0), start (the document's tokens
    before it), length, token_ids (little-endian unsigned numbers of ``id_bytes`` bytes: 2 halve what is
    written and moved, for vocabularies of up to 65,536 tokens), sequence_id, offset (of the piece in its
    sequence; a sequence has no gaps). A plan of the sequences needs no ids: with ``digest``, token_ids
    holds that function of them, and the ids themselves are neither written nor moved.
    """
    pieces = encode_pieces(docs, vocabulary_path, capacity, end_id, id_col, text_col, id_bytes)
    if digest:
        pieces = pieces.withColumn("token_ids", digest("token_ids"))
    pieces = stored(pieces, "pieces")
    placed = pack_lengths(pieces.filter(F.col("length") < capacity).select("_key", "length"), capacity)
    return (pieces.join(placed, "_key", "left")
            .withColumn("sequence_id", F.coalesce("sequence_id", -1 - F.col("_key")))  # full by itself
            .withColumn("offset", F.coalesce("offset", F.lit(0).cast("long"))).drop("_key"))
