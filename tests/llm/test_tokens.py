"""Encoding agrees with the tokenizers library, and token files give every document back."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import LongType, StructField
from tokenizers import Tokenizer

from loopline.llm import bpe, token_files
from tests.llm.rows import ODD, documents, prose, with_clashes


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_decoded_text_match_the_library(spark, path):
    # Letters that become a letter and a mark once composed or lower-cased.
    marked = ["ŞİŞLİ. end", "\u0958. x\u0958, \u0958", "\ufb1d, \ufb1d. \ufb1d"]
    texts = ODD + marked + prose(5)
    docs = with_clashes(documents(spark, texts), "ids", "decoded", "key")
    rows = bpe.decode(bpe.encode(docs, path), path).orderBy("doc_id").collect()
    library = Tokenizer.from_file(path)
    for text, row in zip(texts, rows, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert row.key == "kept"


def test_no_documents(spark, path):
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).count() == 0


def test_token_files_round_trip_in_key_order(spark, path, tmp_path, monkeypatch):
    texts = ODD + prose(300)
    docs = documents(spark, texts).repartition(5)
    token_files.write_token_files(docs, path, str(tmp_path / "files"))
    key = StructField("doc_id", LongType())
    rows = token_files.read_token_files(spark, str(tmp_path / "files"), key).orderBy("doc_id").collect()
    library, start = Tokenizer.from_file(path), 0
    for i, (text, row) in enumerate(zip(texts, rows, strict=True)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, zlib.crc32(row.ids)) == (i, start, zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    some = token_files.read_token_files(spark, str(tmp_path / "files"), key, wanted=[3, 200]).collect()
    assert sorted(some) == [rows[3], rows[200]]


def test_empty_table_gives_no_files(spark, path, tmp_path):
    token_files.write_token_files(documents(spark, []), path, str(tmp_path / "files"))
    assert token_files.read_token_files(spark, str(tmp_path / "files"), StructField("doc_id", LongType())).count() == 0


def test_only_wanted_documents_are_decompressed_and_damage_is_noticed(monkeypatch):
    monkeypatch.setattr(token_files, "READ_BYTES", 40)
    sink = pa.BufferOutputStream()
    writer = token_files.FrameWriter(sink)
    sizes = [4, 4, 25, 0, 6, 9]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    tokens = np.arange(starts[-1], dtype=np.uint32)
    writer.add(pa.array(range(3)), tokens[: starts[3]], starts[:4])
    writer.add(pa.array(range(3, 6)), tokens[starts[3] :], starts[3:] - starts[3])
    assert writer.close() == (6, sum(sizes))
    data = sink.getvalue().to_pybytes()
    reader = token_files.FrameReader(pa.BufferReader(data))
    found = [(k, t[a:b].tolist()) for keys, t, s, _ in reader.documents() for k, a, b in zip(keys.to_pylist(), s, s[1:])]
    assert found == [(i, tokens[starts[i] : starts[i + 1]].tolist()) for i in range(6)]
    plain = []
    monkeypatch.setattr(reader, "frame", lambda i, packed, frame=reader.frame: plain.append(frame(i, packed)) or plain[-1])
    assert [keys.to_pylist() for keys, *_ in reader.documents([2, 5])] == [[2], [5]]
    assert [len(x) // 4 for x in plain] == [25, 9]
    # A byte of the first frame's data, deliberately damaged for the test.
    broken = bytearray(data)
    broken[12] ^= 255
    with pytest.raises(Exception):
        list(token_files.FrameReader(pa.BufferReader(bytes(broken))).documents([0]))
