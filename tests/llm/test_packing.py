import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quillspark.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_crossover_keeps_every_document_once():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 100, 300)
    parents = [packing._first(lengths, 100, rng, 0.3) for _ in range(2)]
    child = packing.crossover(*parents, lengths, 100, rng)
    held = np.bincount(child.bins, lengths, minlength=len(child.room))
    assert (100 - held == child.room).all() and held.min() > 0 and held.max() <= 100


def test_evolution_is_no_worse_than_best_fit():
    rng = np.random.default_rng(2)
    for lengths in (rng.integers(20, 70, 200), rng.integers(1, 100, 50), np.array([100])):
        plain = packing._first(lengths, 100, rng, 0)
        assert len(packing.evolve(lengths, 100, [plain], rng)[0].room) <= len(plain.room)


def fewest(lengths, capacity):
    """Bins of the best packing, by trying every bin for every document."""
    best = len(lengths)

    def put(i, room):
        nonlocal best
        if len(room) >= best:
            return
        if i == len(lengths):
            best = len(room)
            return
        for b in range(len(room)):
            if room[b] >= lengths[i]:
                put(i + 1, [*room[:b], room[b] - lengths[i], *room[b + 1:]])
        put(i + 1, [*room, capacity - lengths[i]])

    put(0, [])
    return best


def lengths_table(spark, lengths, parts=1):
    rows = [(i, int(n)) for i, n in enumerate(lengths)]
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, parts), "_key long, length long")


def test_few_documents_are_packed_as_well_as_by_trying_all_ways(spark):
    # Best fit by falling length alone needs a bin too many for the first two.
    for lengths in ([42, 43, 26, 28, 36, 48, 28, 47, 44, 24], [29, 28, 32, 54, 31, 21, 18, 15, 36, 31], [60, 50, 40]):
        placed = packing.pack_lengths(lengths_table(spark, lengths), 100).toPandas()
        held = placed.assign(length=np.array(lengths)[placed._key]).groupby("sequence_id").length.sum()
        assert len(placed) == len(lengths) and held.max() <= 100 and len(held) == fewest(lengths, 100)


def test_documents_of_different_partitions_share_sequences(spark):
    placed = packing.pack_lengths(lengths_table(spark, [600] * 300 + [400] * 300, 2), 1024)
    assert placed.select("sequence_id").distinct().count() == 300


def test_pieces_give_the_documents_back(spark):
    texts = {1: "a b c", 2: None, 3: "", 4: "word " * 200, 5: "two  spaces " * 40}
    rows = [(i, t, "x") for i, t in texts.items()] + [(1, "a b c", "x"), (None, "d", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string")
    pieces = packing.pack_documents(docs, PATH, capacity=64).toPandas()
    library = Tokenizer.from_file(PATH)
    for i in (2, 3, 4, 5):
        own = pieces[pieces.doc_id == i].sort_values("piece")
        ids = np.frombuffer(b"".join(own.token_ids), "<u4").tolist()
        assert ids == library.encode(texts[i] or "", add_special_tokens=False).ids + [2]
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]]
        assert (own.length[1:] == 64).all()
    assert (pieces.doc_id == 1).sum() == 2 and pieces.doc_id.isna().sum() == 1
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 64
    digests = packing.pack_documents(docs, PATH, capacity=64, digest=F.crc32).toPandas()
    assert sorted(digests.token_ids) == sorted(zlib.crc32(ids) for ids in pieces.token_ids)
    short = packing.pack_documents(docs, PATH, capacity=64, id_bytes=2).toPandas()
    wide = [np.frombuffer(ids, "<u2").astype("<u4").tobytes() for ids in short.token_ids]
    assert sorted(wide) == sorted(pieces.token_ids)
    assert packing.pack_documents(docs.limit(0), PATH).count() == 0
