"""How far the sources of a language differ in their words, and which words set each source apart."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillspark.llm.arrow import ragged
from quillspark.llm.storage import stored

#: Probabilities are whole numbers of this fraction.
UNIT = 1_000_000_000
#: Distinct terms that a task counts before it sends them, bytes of a text that are split at once, and
#: pairs of sources that are valued at once.
GATHER, SLICE, PAIRS = 400_000, 4_000_000, 500_000

# In lower-cased UTF-8: runs of letters a-z and of characters beyond ASCII.
_TERM, _BETWEEN = re.compile(rb"[a-z\x80-\xff]+"), re.compile(rb"[^a-z\x80-\xff]")


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists that end between two terms."""
    start = 0
    while start < len(text):
        end = _BETWEEN.search(text, min(start + SLICE, len(text)))
        end = end.start() if end else len(text)
        yield _TERM.findall(text, start, end)
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each term and documents with it, by language and source, added up within the task."""
    uses, docs = defaultdict(Counter), defaultdict(Counter)

    def send() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in uses.items():
            terms = list(counts)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
                "term": pa.array(terms, pa.binary()).cast(pa.string()), "n": pa.array(counts.values(), pa.int64()),
                "docs": pa.array([docs[lang, source][t] for t in terms], pa.int64())})
        uses.clear()
        docs.clear()

    for batch in batches:
        texts = pc.cast(batch["text"], pa.large_binary())
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
            seen = set()
            for terms in _terms(text.as_py().lower()):  # bytes.lower changes A-Z alone
                uses[lang, source].update(terms)
                seen.update(terms)
            docs[lang, source].update(seen)
        if sum(map(len, uses.values())) > GATHER:
            yield from send()
    yield from send()


def _distance(p, q):
    """(p - q)^2 / (p + q), rounded down; exact in 64 bits for numbers up to ``UNIT`` + 1."""
    return (p - q) * (p - q) // (p + q)


def _shared_starts(group: np.ndarray, p: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each row of items, how many of its first items the next row has as well."""
    lengths = np.diff(offsets)
    common = np.minimum(lengths[:-1], lengths[1:])
    here, there = ragged(offsets[:-2], common), ragged(offsets[1:-1], common)
    differs = (group[here] != group[there]) | (p[here] != p[there])
    before = np.concatenate(([0], np.cumsum(~differs)))
    ends = np.cumsum(common)
    # Items equal up to the first difference: its place, or the whole common length.
    place = np.flatnonzero(differs)
    first = np.searchsorted(place, ends - common)
    found = np.append(place, before.shape[0])[first]
    return np.append(np.minimum(found - (ends - common), common), 0)


def _pair_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk the tree that rows of items (group, p, zero) form, and add up each pair's corrections.

    The rows come in order, so the tree's paths pass one after the other and only one is open. A node's
    count is the number of terms whose rows pass through it. It is paired with each of its ancestors
    once, however many terms share the path.
    """
    totals = defaultdict(int)
    for batch in batches:
        if not len(batch):
            continue
        items = batch["items"]
        offsets = items.offsets.to_numpy().astype(np.int64)
        group, p, zero = (items.values.field(i).to_numpy() for i in range(3))
        shared = _shared_starts(group, p, offsets)
        lengths, passed, open_nodes = np.diff(offsets), [], []
        for length, n, kept in zip(lengths.tolist(), batch["n"].to_pylist(), shared.tolist()):
            open_nodes += [0] * (length - len(open_nodes))
            open_nodes[-1] += n
            while len(open_nodes) > kept:
                passed.append(open_nodes.pop())
                if open_nodes:
                    open_nodes[-1] += passed[-1]
        closed = lengths - shared
        row = np.repeat(np.arange(len(lengths)), closed)
        depth = lengths[row] - 1 - ragged(np.zeros_like(closed), closed)
        count, pairs, start = np.array(passed, np.int64), np.cumsum(depth), 0
        while start < len(row):
            end = max(start + 1, int(np.searchsorted(pairs, (pairs[start - 1] if start else 0) + PAIRS, "right")))
            part, above = slice(start, end), depth[start:end]
            a = ragged(offsets[row[part]], above)
            b = np.repeat(offsets[row[part]] + above, above)
            value = (_distance(p[a], p[b]) - _distance(p[a], zero[b]) - _distance(zero[a], p[b])
                     + _distance(zero[a], zero[b])) * np.repeat(count[part], above)
            key, place = np.unique(group[a] << 32 | group[b], return_inverse=True)
            sums = np.zeros(len(key), np.int64)
            np.add.at(sums, place, value)
            for k, v in zip(key.tolist(), sums.tolist()):
                totals[k] += v
            start = end
    yield pa.RecordBatch.from_pydict({"a": pa.array([k >> 32 for k in totals], pa.int64()),
                                      "b": pa.array([k & 0xFFFFFFFF for k in totals], pa.int64()),
                                      "value": pa.array(totals.values(), pa.int64())})


def _probability(n: str, total: str, terms: str) -> Column:
    """Smoothed share of ``n`` uses among ``total`` uses of ``terms`` terms, in steps of 1 / ``UNIT``."""
    return F.expr(f"1 + cast((cast({n} as decimal(20, 0)) + 2) * {UNIT} div (cast({total} as decimal(20, 0)) + 2 * {terms}) as long)")


def _far(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10, text_col: str = "text",
                      lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Distances between the sources of each language, and the terms that each source uses more.

    A term is a run of letters a-z (A-Z count as these) and of characters beyond ASCII. A language keeps
    the terms that at least ``min_docs`` of its documents have. With p and q the smoothed shares of a term
    in two places, their distance in that term is (p - q)^2 / (p + q); all numbers are whole and exact.
    Rows of part "pair" give, for each source, its distance from each other source of the language over
    all kept terms; rows of part "term" the ``top_terms`` terms that it uses more than the language does,
    by their distance. Columns: lang, source, part, item (the other source or the term), value, rank
    (largest value first, then smallest item).

    Null texts, languages and sources are empty strings. Repeated rows are documents of their own. A
    source without kept terms has distances as well, 0 if its language keeps no term. No document gives
    no row. The result has a row for each pair of sources, so the table of sources is taken to be small;
    terms and documents may be any number.

    Most terms occur in few sources. Two sources' distance is what terms that neither uses contribute,
    for all terms, plus corrections: those for terms that one source uses, counted by share, and those for
    terms that both use. The latter come from a frequent-pattern tree: a term's row lists its sources in
    order with its share in each, and rows with the same beginning share a path.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    docs = docs.select(empty(lang_col).alias("lang"), empty(source_col).alias("source"), empty(text_col).alias("text"))
    terms = stored(docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
                   .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
                   .groupBy("lang", "term").agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"),
                                                F.collect_list(F.struct("source", "n")).alias("uses"))
                   .filter(F.col("docs") >= min_docs).drop("docs"), "terms")
    uses = terms.select("lang", "term", "total", F.inline("uses"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("lang_uses"))
    sources = stored(
        docs.select("lang", "source").distinct()
        .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("source_uses")), ["lang", "source"], "left")
        .join(langs, "lang", "left").fillna(0)
        .withColumn("group", F.row_number().over(Window.orderBy("lang", "source")).cast("long"))
        .withColumn("zero", F.when(F.col("n_terms") > 0, _probability("0", "source_uses", "n_terms"))), "sources")
    shares = (uses.join(sources, ["lang", "source"])
              .select("lang", "source", "group", "term", "zero", _probability("n", "source_uses", "n_terms").alias("p"),
                      _probability("total", "lang_uses", "n_terms").alias("q")))

    rows = (shares.groupBy("lang", "term").agg(F.array_sort(F.collect_list(F.struct("group", "p", "zero"))).alias("items"))
            .filter(F.size("items") > 1).groupBy("items").agg(F.count("*").alias("n")))
    both = (rows.repartition(F.slice("items", 1, 2)).sortWithinPartitions("items")
            .mapInArrow(_pair_corrections, "a long, b long, value long"))
    other = sources.select("lang", F.col("group").alias("b"), F.col("zero").alias("zero_b"))
    one = (shares.groupBy("lang", F.col("group").alias("a"), "p", "zero").agg(F.count("*").alias("n"))
           .join(other, "lang").filter("a != b")
           .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
                   (F.col("n") * (_far("p", "zero_b") - _far("zero", "zero_b"))).alias("value")))
    neither = (sources.select("lang", F.col("group").alias("a"), "zero", "n_terms").join(other, "lang").filter("a < b")
               .select("a", "b", F.coalesce(F.col("n_terms") * _far("zero", "zero_b"), F.lit(0)).alias("value")))
    sums = (neither.unionByName(one).unionByName(both).groupBy("a", "b").agg(F.sum("value").alias("value")))
    names = sources.select(F.col("group").alias("a"), "lang", "source")
    pairs = (sums.unionByName(sums.select(F.col("b").alias("a"), F.col("a").alias("b"), "value"))
             .join(names, "a").join(names.select(F.col("a").alias("b"), F.col("source").alias("item")), "b")
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    used_more = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                              _far("p", "q").alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    ranked = lambda part: part.withColumn("rank", F.row_number().over(best))
    return ranked(pairs).unionByName(ranked(used_more).filter(F.col("rank") <= top_terms))
