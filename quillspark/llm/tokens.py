"""Token ids and token counts of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from quillspark.llm.arrow import ragged, text_slices, with_columns
from quillspark.llm.words import text_buffer

# How byte-level BPE cuts text before it merges bytes: contractions, words, numbers and other
# signs, each with the space before it, then white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space next to other white space: a cut there could change the pieces.
UNSAFE = r"[\s\x0B\x{85}\p{Z}] | [\s\x0B\x{85}\p{Z}]"
BATCH_BYTES = 8 << 20


def _byte_values() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: printable Latin-1 characters
    for themselves, the other bytes in order from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Token ids of texts under the vocabulary of one ``tokenizers`` file (byte-level BPE).

    It merges the same bytes in the same order as that library and gives the same ids, several
    times faster. Texts are cut before each single space that stands between two other characters
    than white space. No token reaches over such a place, so the distinct pieces of a batch are
    encoded once, in one call, and counted out again by their bytes.
    """

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        values = _byte_values()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(values[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.bpe = tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks,
                                     special_tokens=special)
        self.token_bytes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, i in ranks.items():
            self.token_bytes[i] = len(token)
        self.whole = "|".join([UNSAFE, *map(re.escape, special)])

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of " " + piece for all pieces, and where each piece's ids end."""
        joined = pc.binary_join_element_wise(" ", pieces, "")
        data, offsets = text_buffer(joined)
        ids = self.bpe.encode_to_numpy(data.tobytes().decode(), disallowed_special=())
        return ids, np.searchsorted(np.cumsum(self.token_bytes[ids]), offsets[1:]) + 1

    def _batch(self, texts: pa.Array, with_ids: bool) -> tuple[np.ndarray, np.ndarray | None]:
        whole = pc.match_substring_regex(texts, self.whole)
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        first = cut.offsets.to_numpy()
        first = first[:-1] - first[0]
        pieces = cut.flatten().dictionary_encode()
        codes = pieces.indices.to_numpy()
        ids, ends = self._encode_pieces(pieces.dictionary)
        # Nothing stands before the first piece of a text, so these are encoded by themselves.
        heads = pc.if_else(whole, texts, pieces.dictionary.take(pa.array(codes[first])))
        own = [self.bpe.encode(t, allowed_special="all") for t in heads.to_pylist()]
        lengths = np.diff(ends, prepend=0)
        own_lengths = np.fromiter(map(len, own), np.int64, len(own))
        sizes = lengths[codes]
        sizes[first] = own_lengths
        counts = np.add.reduceat(sizes, first)
        if not with_ids:
            return counts, None
        begins = (ends - lengths)[codes]
        begins[first] = len(ids) + np.cumsum(own_lengths) - own_lengths
        store = np.concatenate([ids, np.fromiter(chain.from_iterable(own), np.uint32)])
        return counts, store[ragged(begins, sizes)]

    def batches(self, texts: pa.Array, ids: bool,
                max_bytes: int = BATCH_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
        """Token counts of the texts in turn, and their ids one after the other if asked for.
        Null texts are empty. A batch holds about ``max_bytes`` of text."""
        texts = pc.fill_null(texts, "")
        for start, end in text_slices(texts, max_bytes):
            yield self._batch(texts.slice(start, end - start), ids)


@functools.lru_cache(maxsize=2)
def encoder(vocabulary: str) -> Encoder:
    """One encoder for all batches of a Python worker."""
    return Encoder(vocabulary)


def read_vocabulary(path: str) -> str:
    """A vocabulary file's text, read where the job starts and sent with its tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def count_tokens(docs: DataFrame, vocabulary_path: str, text_col: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``docs`` with n_bytes (UTF-8) and n_tokens of each whole text; ids never leave the task.

    Begin and end tokens are not added; a special token's string inside a text counts as that
    token. Null and empty texts have 0 bytes and 0 tokens. Rows are neither merged nor dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def counts(batches):
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index(text_col))
            n = [c for c, _ in encoder(shared.value).batches(texts, ids=False)]
            size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield batch, [size, np.concatenate(n) if n else np.zeros(0, np.int64)]

    return with_columns(docs, [StructField("n_bytes", LongType()), StructField("n_tokens", LongType())],
                        counts, keep)
