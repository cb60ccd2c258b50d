"""Scores of texts under a trigram language model that is learnt from the same collection.

The probability of word w after word v is (c(v, w) + prior * P(w)) / (c(v) + prior): counts of the
training texts, smoothed towards the single-word probabilities P. After the words u and v it is
(c(u, v, w) + share * (c(v, w) + prior * P(w))) / (c(u, v) + share * (c(v) + prior)), which is smoothed
towards the probability after v alone. Its logarithm is a sum of a part for w with the words before
it and a part for v with the word before it, so everything that needs the counts of one word can be
done in one place. Each task that owns some words builds tries of the contexts they follow, and looks
up the words of all texts in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillspark.llm.arrow import text_slices
from quillspark.llm.elias_fano import Trie
from quillspark.llm.storage import stored
from quillspark.llm.words import END, combine, word_hashes

#: A word with more than this share of all words is spread over many tasks; at most 1,000 words are.
HOT_SHARE = 0.001
SHARD_BYTES, CHUNK_TOKENS, SLICE_BYTES = 10 << 20, 1_000_000, 2 << 20
SUMS = ("score", "base_score", "n_tokens", "n_known", "copies")
ROWS = ("shard int, chunk long, docs binary, words binary, pairs binary, contexts binary, triples binary, "
        "wider binary, trains binary, uses binary, users binary")
START = np.uint64(0x2545F4914F6CDD1D)


def token_contexts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each token (words, then an end), the token before it, the one before that, and its text's number."""
    words, first = word_hashes(texts, lower=True)
    tokens = np.insert(words, first[1:], END)
    text = np.repeat(np.arange(len(texts)), np.diff(first) + 1)
    begins = first[:-1] + np.arange(len(texts))
    before = np.concatenate(([START], tokens[:-1]))
    before[begins] = START
    earlier = np.concatenate(([START], before[:-1]))
    earlier[begins] = START
    return tokens, before, earlier, text


def _word_counts(texts: DataFrame) -> DataFrame:
    """word, trained (its tokens in training texts) and n (in all texts)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def rows() -> pa.RecordBatch:
            tokens, trained = map(np.concatenate, zip(*held))
            words, which, counts = np.unique(tokens, return_inverse=True, return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(words.view(np.int64)), pa.array(np.bincount(which, trained).astype(np.int64)),
                 pa.array(counts)], ["word", "trained", "n"])

        for batch in batches:
            for a, b in text_slices(batch.column(1), SLICE_BYTES):
                tokens, _, _, text = token_contexts(batch.column(1).slice(a, b - a))
                trains = batch.column(2).slice(a, b - a).to_numpy(zero_copy_only=False)
                held.append((tokens, trains[text]))
                n += len(tokens)
                if n > CHUNK_TOKENS:
                    yield rows()
                    held, n = [], 0
        if held:
            yield rows()

    return (texts.mapInArrow(count, "word long, trained long, n long")
            .groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("n").alias("n")))


def _by_byte(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones, and so on."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T.tobytes()


def _from_bytes(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``_by_byte`` wrote."""
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def _changes(words: np.ndarray, contexts: np.ndarray, wider: np.ndarray,
             shard: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where sorted rows have a new word, a new pair of word and context, and a new triple."""
    differ = lambda x: np.concatenate(([True], x[1:] != x[:-1]))
    word = differ(words) if shard is None else differ(words) | differ(shard)
    pair = word | differ(contexts)
    return word, pair, pair | differ(wider)


def _chunk_rows(chunk: int, keys: np.ndarray, tokens: np.ndarray, before: np.ndarray, earlier: np.ndarray,
                text: np.ndarray, trains: np.ndarray, hot: np.ndarray, shards: int) -> pa.RecordBatch:
    """The tokens of many texts as one row per shard: its words, the contexts of each, the wider contexts
    of each of these, and the texts that use the triple, once per use. Numbers lie byte by byte, as
    their high bytes are mostly equal and take little room when they are compressed."""
    named = combine(tokens, before)
    contexts = (named >> np.uint64(32)).astype(np.uint32)
    wider = (combine(named, earlier) >> np.uint64(32)).astype(np.uint32)
    owner = np.where(np.isin(tokens, hot), combine(before, tokens), tokens) >> np.uint64(7)
    shard = (owner % np.uint64(shards)).astype(np.int32)
    order = np.lexsort((wider, contexts, tokens, shard))
    shard, tokens, contexts, wider, text = (x[order] for x in (shard, tokens, contexts, wider, text))
    word, pair, triple = map(np.flatnonzero, _changes(tokens, contexts, wider, shard))
    uses = np.diff(triple, append=len(tokens)).astype(np.uint32)
    triples = np.diff(np.searchsorted(triple, pair), append=len(triple)).astype(np.uint32)
    pairs = np.diff(np.searchsorted(pair, word), append=len(pair)).astype(np.uint32)
    edges = np.concatenate(([0], np.flatnonzero(np.diff(shard)) + 1, [len(shard)]))
    rows = []
    for a, b in zip(edges[:-1], edges[1:]):
        w, p, t = (slice(*np.searchsorted(x, (a, b))) for x in (word, pair, triple))
        users, docs = np.unique(text[a:b], return_inverse=True)
        small = np.uint16 if len(users) <= 1 << 16 else np.uint32
        rows.append((int(shard[a]), chunk, keys[users].tobytes(), tokens[word[w]].tobytes(), _by_byte(pairs[w]),
                     _by_byte(contexts[pair[p]]), _by_byte(triples[p]), _by_byte(wider[triple[t]]),
                     trains[users].tobytes(), _by_byte(uses[t]), _by_byte(docs.astype(small))))
    types = [pa.int32(), pa.int64()] + [pa.binary()] * 9
    columns = list(map(pa.array, zip(*rows), types))
    return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in ROWS.split(", ")])


class Model:
    """Single-word statistics that all tasks share."""

    def __init__(self, tokens: int, distinct: int, once: int, twice: int, hot: dict[int, int], prior: float,
                 share: float):
        self.tokens, self.distinct, self.prior, self.share = tokens, distinct, prior, share
        self.cut = once / (once + 2 * twice) if once else 0.5
        self.hot = np.array(sorted(hot), np.uint64)
        self.hot_counts = np.array([hot[w] for w in sorted(hot)], np.int64)

    def chance(self, counts: np.ndarray) -> np.ndarray:
        """Probability of a word by its training count; all unknown words are one."""
        unknown = (self.cut * self.distinct + 1) / (self.tokens + 1)
        return np.where(counts > 0, (counts - self.cut) / (self.tokens + 1), unknown)

    def counts(self, words: np.ndarray, own: np.ndarray) -> np.ndarray:
        """Training counts of a shard's words: its own, or the totals of words that are spread."""
        if not len(self.hot):
            return own
        at = np.minimum(np.searchsorted(self.hot, words), len(self.hot) - 1)
        return np.where(self.hot[at] == words, self.hot_counts[at], own)


def _score_shard(rows: pa.Table, model: Model) -> pa.Table:
    """What a shard's words add to the sums of each text, with the texts of a chunk in one row."""
    words = [np.frombuffer(x, np.uint64) for x in rows["words"].to_pylist()]
    pairs, contexts, triples, wider, uses = (
        [_from_bytes(x, np.uint32) for x in rows[c].to_pylist()]
        for c in ("pairs", "contexts", "triples", "wider", "uses"))

    def users_of(i: int) -> np.ndarray:
        small = np.uint16 if len(rows["docs"][i].as_py()) <= 8 << 16 else np.uint32
        return _from_bytes(rows["users"][i].as_py(), small)

    trained = [np.add.reduceat(np.frombuffer(x, bool)[users_of(i)], np.cumsum(n, dtype=np.int64) - n,
                               dtype=np.uint32)
               for i, (x, n) in enumerate(zip(rows["trains"].to_pylist(), uses))]
    all_words = np.concatenate([np.repeat(np.repeat(w, p), t) for w, p, t in zip(words, pairs, triples)])
    all_contexts = np.concatenate([np.repeat(c, t) for c, t in zip(contexts, triples)])
    all_wider, all_trained = np.concatenate(wider), np.concatenate(trained)
    order = np.lexsort((all_wider, all_contexts, all_words))
    all_words, all_contexts, all_wider, all_trained = (
        x[order] for x in (all_words, all_contexts, all_wider, all_trained))
    _, new, new_triple = map(np.flatnonzero, _changes(all_words, all_contexts, all_wider))
    seen = np.add.reduceat(all_trained, new, dtype=np.int64)
    own, which = np.unique(all_words[new], return_inverse=True)
    counts = model.counts(own, np.bincount(which, seen).astype(np.int64))
    held = seen > 0
    smoothed = seen + model.prior * model.chance(counts)[which]
    trie = Trie(own, np.bincount(which[held], minlength=len(own)), all_contexts[new][held], np.log10(smoothed[held]))
    seen_triple = np.add.reduceat(all_trained, new_triple, dtype=np.int64)
    of = np.searchsorted(new, new_triple, side="right") - 1
    learnt = seen_triple > 0
    wide = Trie(np.arange(held.sum(), dtype=np.uint64), np.bincount(of[learnt], minlength=len(new))[held],
                all_wider[new_triple][learnt], np.log10(seen_triple + model.share * smoothed[of])[learnt])
    del all_words, all_contexts, all_wider, all_trained, order, of, seen_triple, smoothed

    out = []
    for i, docs in enumerate(rows["docs"].to_pylist()):
        docs = np.frombuffer(docs, np.int64)
        users = users_of(i)
        word = np.repeat(words[i], pairs[i])
        count, ends = counts[np.searchsorted(own, word)], word == END
        back_off = model.prior * model.chance(count)
        value, place, found = trie.find(word, contexts[i])
        after = np.where(ends, count, np.where(found, 10**value - back_off, 0))  # an end stands for the next start
        as_context = np.log10(after + model.share * (count + model.prior))
        base = np.log10((count + 1) / (model.tokens + model.distinct + 1))
        shorter = np.log10(model.share * np.where(found, 10**value, back_off))
        each = lambda x: np.repeat(x, triples[i])
        value, _, known = wide.find(each(np.where(found, place, len(held)).astype(np.uint64)), wider[i])
        total = lambda x: np.bincount(users, np.repeat(x, uses[i]), len(docs))
        sums = [total(np.where(known, value, each(shorter)) - each(as_context)), total(each(base)),
                total(np.ones(len(known))), total(each(count > 0)), total(each(ends))]
        out.append(_by_byte(np.concatenate(sums).astype(np.float64)))
    return pa.table({"chunk": rows["chunk"], "docs": rows["docs"], "sums": pa.array(out, pa.binary())})


def _add_up(rows: pa.Table) -> pa.Table:
    """The sums of each text of a chunk over all shards."""
    keys = [np.frombuffer(x, np.int64) for x in rows["docs"].to_pylist()]
    sums = np.concatenate([_from_bytes(x, np.float64).reshape(len(SUMS), -1)
                           for x in rows["sums"].to_pylist()], axis=1)
    key, which = np.unique(np.concatenate(keys), return_inverse=True)
    return pa.table({"key": key} | {name: np.bincount(which, part) for name, part in zip(SUMS, sums)})


def score_texts(docs: DataFrame, held_out: Column, prior: float = 500.0, share: float = 0.05,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of those where ``held_out`` does not hold.

    A text is its words, A-Z read as a-z, and one end; null texts are an end alone. Columns:
    ``id_col``, held_out, n_tokens, n_known (tokens that training texts have), train_tokens, base_score
    (under single-word counts plus one) and score. Repeated rows train as often as they occur and are
    scored alike. With no training text all words are unknown.
    """
    spark = docs.sparkSession
    docs = docs.select(id_col, F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).alias("_text"),
                       F.xxhash64(id_col, text_col).alias("_key"))
    texts = docs.select("_key", "_text", (~F.col("held_out")).alias("_trains"))
    counts = stored(_word_counts(texts), "word-counts")
    tokens, distinct, once, twice, n = (x or 0 for x in counts.agg(
        F.sum("trained"), F.count_if(F.col("trained") > 0), F.count_if(F.col("trained") == 1),
        F.count_if(F.col("trained") == 2), F.sum("n")).head())
    hot = {r["word"] % 2**64: r["trained"] for r in counts.filter(F.col("n") > HOT_SHARE * n).collect()}
    shared = spark.sparkContext.broadcast(Model(tokens, distinct, once, twice, hot, prior, share))
    shards = (texts.agg(F.sum(F.octet_length("_text"))).head()[0] or 0) // SHARD_BYTES + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, texts_held, chunk = [], 0, 0, TaskContext.get().partitionId() << 32
        for batch in batches:
            for a, b in text_slices(batch.column(1), SLICE_BYTES):
                tokens, before, earlier, text = token_contexts(batch.column(1).slice(a, b - a))
                held.append((batch.column(0).slice(a, b - a).to_numpy(), tokens, before, earlier, text + texts_held,
                             batch.column(2).slice(a, b - a).to_numpy(zero_copy_only=False)))
                size, texts_held = size + len(tokens), texts_held + b - a
                if size > CHUNK_TOKENS:
                    yield _chunk_rows(chunk, *map(np.concatenate, zip(*held)), shared.value.hot, shards)
                    held, size, texts_held, chunk = [], 0, 0, chunk + 1
        if held:
            yield _chunk_rows(chunk, *map(np.concatenate, zip(*held)), shared.value.hot, shards)

    sums = (texts.mapInArrow(pack, ROWS).groupBy("shard")
            .applyInArrow(lambda rows: _score_shard(rows, shared.value), "chunk long, docs binary, sums binary")
            .groupBy("chunk").applyInArrow(_add_up, "key long, " + ", ".join(f"{c} double" for c in SUMS))
            .groupBy("key").agg(*[F.sum(c).alias(c) for c in SUMS]))
    of_one = lambda c: F.col(c) / F.col("copies")  # equal rows have one key and one sum
    whole = lambda c: F.round(of_one(c)).cast("long").alias(c)
    return (docs.drop("_text").join(stored(sums, "text-scores"), F.col("_key") == F.col("key"), "left")
            .select(id_col, "held_out", whole("n_tokens"), whole("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"),
                    of_one("base_score").alias("base_score"), of_one("score").alias("score")))
