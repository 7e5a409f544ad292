import os
import zlib

import numpy as np
import pytest
import zstandard
from hypothesis import given, settings, strategies as st
from pyarrow import fs
from tokenizers import Tokenizer

from tracemill.llm.encoding import Encoder
from tracemill.llm.token_files import read_parts, read_token_file, read_token_files, write_token_files

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ENCODER, WHOLE = Encoder(PATH), Tokenizer.from_file(PATH)


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet="ab é'sS.,\n\t 12 жß²́-", max_size=30))
def test_pieces_give_the_ids_of_the_whole_text(text):
    assert np.frombuffer(ENCODER.encode(text), ENCODER.dtype).tolist() == WHOLE.encode(text, add_special_tokens=False).ids


def test_round_trip_in_order_with_odd_rows(spark, scratch):
    rows = [(3, "the end"), (1, ""), (2, None), (7, "long " * 60_000), (None, "no id"), (5, "same"), (5, "same"), (-4, "<|endoftext|> x")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, tokens string")
    write_token_files(docs, PATH, f"{scratch}/out")
    found = sorted(read_token_files(spark, f"{scratch}/out").collect(), key=lambda r: r.start)
    at = 0
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = WHOLE.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, at, len(ids))
        assert np.frombuffer(row.tokens, "<u4").tolist() == ids
        at += len(ids)
    assert [r.doc_id for r in read_token_files(spark, f"{scratch}/out", [3]).collect()] == [3]


def test_empty_table(spark, scratch):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), PATH, f"{scratch}/out")
    assert read_token_files(spark, f"{scratch}/out").count() == 0


def test_damage_is_noticed(spark, scratch):
    write_token_files(spark.createDataFrame([(1, "some words to damage " * 50)], "doc_id long, text string"), PATH, f"{scratch}/out")
    part = read_parts(spark, f"{scratch}/out").first()
    path = f"{scratch}/out/{part.path}"
    data = bytearray(open(path, "rb").read())
    data[20] ^= 1
    with open(path, "wb") as f:
        f.write(data)
    with pytest.raises(zstandard.ZstdError), fs.LocalFileSystem().open_input_file(path) as source:
        list(read_token_file(source, part.width))
