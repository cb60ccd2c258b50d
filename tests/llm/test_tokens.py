import os

import pyarrow as pa
from tokenizers import Tokenizer

from quillspark.llm import tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", None, " ", "  ", "a  b", " a b ", "x<|endoftext|> y <|endoftext|>", "a\n b", "a\u3000 b",
       "\n\n\n", "don't  we'll I'm 12 34", "\xe9 \xfc \u65e5\u672c \U0001f600", "a \x85b", "a\x1c b",
       "a \x0bb", "long" * 20_000, "word " * 20_000]


def test_ids_equal_the_tokenizers_library():
    library = Tokenizer.from_file(PATH)
    want = [library.encode(t or "", add_special_tokens=False).ids for t in ODD]
    encoder = tokens.Encoder(tokens.read_vocabulary(PATH))
    counts, ids = next(encoder.batches(pa.array(ODD), ids=True))
    assert counts.tolist() == list(map(len, want))
    assert ids.tolist() == sum(want, [])


def test_counts_of_a_table(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD)] + [(None, "a b", "x")],
                                 "doc_id long, text string, n_tokens string")
    rows = tokens.count_tokens(docs, PATH).collect()
    assert len(rows) == len(ODD) + 1 and rows[-1].n_tokens == 2
    assert [r.n_bytes for r in rows[:-1]] == [len((t or "").encode()) for t in ODD]
    assert tokens.count_tokens(docs.limit(0), PATH).count() == 0
