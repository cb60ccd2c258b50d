"""Removal of passages that occur more than once in a collection, by recompression.

Recompression shortens texts in rounds: each round divides all symbols into two classes by their
value and names every pair of a first-class symbol followed by a second-class one. Names depend on
the pair alone, so all tasks agree on them without a shared table. What happens to a word in
``ROUNDS`` rounds depends on few words around it: equal passages have equal symbols inside. A window
of words is filed under one symbol that begins inside it, the same one wherever the window occurs.
Only windows under a shared symbol are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from quillspark.llm.arrow import give_back, ragged, text_slices, thrifty, with_columns
from quillspark.llm.storage import stored
from quillspark.llm.words import combine, mix, text_buffer, word_hashes, word_spans

ROUNDS = 3
#: After the rounds a symbol has at most so many words, and a boundary between symbols depends on
#: fewer words than that to either side.
REACH = 2**ROUNDS
#: Words from a symbol's start that give it its name in the comparison.
CONTEXT = 12
SHARD_BYTES, CHUNK_WORDS, SLICE_BYTES = 32 << 20, 1_000_000, 2 << 20
ROWS = ("shard int, symbols binary, docs binary, starts binary, counts binary, names binary, "
        "more_names binary, again binary")
NOWHERE = np.uint64(2**64 - 1)


def fold(values: np.ndarray, width: int, join: Callable) -> np.ndarray:
    """``join`` over every run of ``width`` neighbours, by doubling. The last two halves may overlap,
    which least and largest values and names of pairs allow."""
    n, size = max(0, len(values) - width + 1), 1
    while size * 2 <= width:
        values = join(values[:-size], values[size:]) if len(values) > size else values[:0]
        size *= 2
    return join(values[:n], values[width - size:width - size + n]) if size < width else values[:n]


def boundaries(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Where a symbol begins after all rounds of naming pairs. ``text`` has each word's text."""
    symbols, starts = words, np.arange(len(words))
    for round_ in range(ROUNDS):
        first = (mix(symbols + np.uint64(round_)) & np.uint64(1)).astype(bool)
        paired = first[:-1] & ~first[1:] & (text[starts[:-1]] == text[starts[1:]])
        names = symbols.copy()
        names[:-1][paired] = combine(symbols[:-1][paired], symbols[1:][paired])
        stay = np.concatenate((np.ones(min(1, len(symbols)), bool), ~paired))
        symbols, starts = names[stay], starts[stay]
    return starts


def file_windows(words: np.ndarray, first: np.ndarray,
                 size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, symbol and name of each window of ``size`` words that lies in one text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    n = max(0, len(words) - size + 1)
    inside = np.flatnonzero(text[:n] == text[size - 1:size - 1 + n])
    named = fold(words, CONTEXT, combine)
    order = np.full(len(words), NOWHERE)
    begins = boundaries(words, text)
    begins = begins[begins < len(named)]
    order[begins] = named[begins]
    # The symbol with the least name, among those that the words of the window alone decide.
    least = fold(order[REACH - 1:], size - CONTEXT - REACH + 2, np.minimum)
    return inside, least[inside], fold(words, size, combine)[inside]


def _chunk_rows(docs: np.ndarray, starts: np.ndarray, symbols: np.ndarray, names: np.ndarray,
                shards: int) -> pa.RecordBatch:
    """The windows of many texts as one row per shard, in runs with one text and symbol.

    A run whose windows all occurred before in the chunk is sent without names, to any shard: it is
    known to be repeated. So a passage in very many texts goes to its shard once per chunk.
    """
    _, at, which, counts = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    new = np.zeros(len(names), bool)
    new[at] = True
    begin = np.flatnonzero(np.concatenate(([True], (symbols[1:] != symbols[:-1]) | (docs[1:] != docs[:-1])
                                           | (starts[1:] != starts[:-1] + 1))))
    length = np.diff(begin, append=len(names))
    told = np.add.reduceat(new, begin, dtype=np.int64) > 0
    shard = np.where(told, symbols[begin] >> np.uint64(20), mix(starts[begin].astype(np.uint64) + docs[begin].view(np.uint64)))
    shard = (shard % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    rows = []
    for part in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
        own = part[np.argsort(~told[part], kind="stable")]
        held = ragged(begin[own][told[own]], length[own][told[own]])
        rows.append((int(shard[part[0]]), *(x.tobytes() for x in (
            symbols[begin[own][told[own]]], docs[begin[own]], starts[begin[own]].astype(np.int32),
            length[own].astype(np.int32), names[held].astype(np.uint32),
            (names[held] >> np.uint64(32)).astype(np.uint16), again[held]))))
    columns = [pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))]
    return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in ROWS.split(", ")])


def _repeated(shard: pa.Table) -> pa.Table:
    """For each text the first words of its windows that occur more than once."""
    column = lambda name, kind: np.frombuffer(b"".join(shard[name].to_pylist()), kind)
    symbols, docs, starts, counts = (column(c, k) for c, k in (
        ("symbols", np.uint64), ("docs", np.int64), ("starts", np.int32), ("counts", np.int32)))
    named = np.concatenate([np.arange(len(d) // 8) < len(s) // 8 for s, d in
                            zip(shard["symbols"].to_pylist(), shard["docs"].to_pylist())])
    names = column("names", np.uint32).astype(np.uint64) | (
        column("more_names", np.uint16).astype(np.uint64) << np.uint64(32))
    _, which, seen = np.unique(combine(np.repeat(symbols, counts[named]), names),
                               return_inverse=True, return_counts=True)
    repeated = np.ones(int(counts.sum()), bool)
    repeated[np.repeat(named, counts)] = (seen[which] > 1) | column("again", bool)
    places, docs = ragged(starts.astype(np.int64), counts)[repeated], np.repeat(docs, counts)[repeated]
    order = np.argsort(docs, kind="stable")
    docs, places = docs[order], places[order].astype(np.int32)
    begin = np.flatnonzero(np.concatenate((np.ones(min(1, len(docs)), bool), docs[1:] != docs[:-1])))
    lists = pa.ListArray.from_arrays(pa.array(np.append(begin, len(docs)).astype(np.int32)), pa.array(places))
    give_back()
    return pa.table({"_key": docs[begin], "_places": lists})


def _repeated_windows(texts: DataFrame, size: int) -> DataFrame:
    """_key and _places: the first words of the windows of each text that occur more than once."""
    total = texts.agg(F.sum(F.octet_length("_text"))).head()[0] or 0
    shards = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // SHARD_BYTES + 1)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            for a, b in text_slices(batch.column(1), SLICE_BYTES):
                words, first = word_hashes(batch.column(1).slice(a, b - a))
                at, symbols, names = file_windows(words, first, size)
                text = np.searchsorted(first, at, side="right") - 1
                keys = batch.column(0).slice(a, b - a).to_numpy()
                held.append((keys[text], at - first[text], symbols, names))
                n += len(at)
                if n >= CHUNK_WORDS:
                    columns, held, n = [np.concatenate(c) for c in zip(*held)], [], 0
                    yield _chunk_rows(*columns, shards)
        if n:
            yield _chunk_rows(*map(np.concatenate, zip(*held)), shards)

    return (texts.mapInArrow(thrifty(pack), ROWS).groupBy("shard")
            .applyInArrow(_repeated, "_key long, _places array<int>")
            .groupBy("_key").agg(F.flatten(F.collect_list("_places")).alias("_places")))


def _kept(texts: pa.Array, places: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words and removed words of each text, and the other words joined by one space."""
    data, offsets = text_buffer(texts)
    starts, ends, first = word_spans(data, offsets)
    lengths = places.value_lengths().fill_null(0).to_numpy()
    at = np.repeat(first[:-1], lengths) + places.flatten().to_numpy()
    change = np.bincount(at, minlength=len(starts) + 1) - np.bincount(at + size, minlength=len(starts) + 1)
    removed = np.cumsum(change)[:len(starts)] > 0
    gone = np.diff(np.concatenate(([0], np.cumsum(removed)))[first])
    stay = np.flatnonzero(~removed)
    size_of = ends[stay] - starts[stay] + 1
    spaced = np.append(data, np.uint8(32))
    joined = spaced[ragged(starts[stay], size_of)]
    finish = np.cumsum(size_of)
    joined[finish - 1] = 32
    bounds = np.concatenate(([0], finish))[np.searchsorted(stay, first)]
    joined = pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(joined)])
    return np.diff(first), gone, joined


def remove_repeated(docs: DataFrame, window_words: int = 50, id_col: str = "doc_id", text_col: str = "text",
                    keep: list[str] | None = None) -> DataFrame:
    """``docs`` with n_words, n_removed and kept_text.

    A word is removed if it lies in a run of ``window_words`` words (at least 28) that also begins
    at another place, in the same text or another one; all such places lose it. kept_text has the
    other words with one space between them. Null texts have no words. Repeated rows repeat each
    other: all their runs go.
    """
    if window_words < CONTEXT + 2 * REACH:
        raise ValueError(f"windows need at least {CONTEXT + 2 * REACH} words")
    docs = docs.withColumns({"_key": F.xxhash64(id_col, text_col), "_text": F.col(text_col)})
    found = stored(_repeated_windows(docs.select("_key", "_text"), window_words), "repeated-windows")
    kept = [c for c in docs.columns if c not in ("_key", "_text")] if keep is None else keep

    def run(batches):
        for batch in batches:
            texts, places = (batch.column(batch.schema.get_field_index(c)) for c in ("_text", "_places"))
            for a, b in text_slices(texts, SLICE_BYTES):
                n, gone, joined = _kept(texts.slice(a, b - a), places.slice(a, b - a), window_words)
                yield batch.slice(a, b - a), [n, gone, pc.utf8_rtrim(joined, " ").cast(pa.string())]

    joined = docs.select(*kept, "_key", "_text").join(found, "_key", "left")
    return with_columns(joined, [StructField("n_words", LongType()), StructField("n_removed", LongType()),
                                 StructField("kept_text", StringType())], run, kept)
