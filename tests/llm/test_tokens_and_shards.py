"""Packing, token files and sharding: exact round trips on small made-up documents."""

from __future__ import annotations

import io
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadscope.llm.interleave import interleave_sources
from leadscope.llm.packing import difference, fill_windows, pack_documents
from leadscope.llm.seekable import TokenFile, TokenWriter, read_token_files, write_token_files
from leadscope.llm.tokens import WordMemoTokenizer

TEXTS = [
    None, "", " ", "one two", "a  b\t\tc \n\n d's it's 'll <|endoftext|>x ", "É é ́a a€, ª,b º. x²,",
    "word!!'s (a)b[c]d^e_f`g{h}|~ \\a 12 345 6a!?  ", "y 　 z\x1c\x1d q", "long words again " * 900, "one two",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n if n != 4 else None, text, "other") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_ids_of_the_whole_text(name):
    memo = WordMemoTokenizer(tokenizer_file(name), most_words=20)
    for text in TEXTS:
        whole = memo.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(memo.encode(text), "<u4").tolist() == whole


def test_differencing_balances_windows_and_opens_more_when_full():
    groups = difference([8, 7, 6, 5, 4], 2)
    assert sorted(n for group in groups for n in group) == [0, 1, 2, 3, 4]
    assert abs(sum([8, 7, 6, 5, 4][n] for n in groups[0]) - 15) <= 2
    assert len(fill_windows([6, 6, 6], 9)) == 3
    assert fill_windows([], 9) == []


def test_packed_pieces_restore_every_document(spark, docs):
    path = tokenizer_file("byte_bpe_50k.json")
    pieces = pack_documents(docs.repartition(2), path).toPandas()
    tokenizer = WordMemoTokenizer(path)
    want = sorted(tokenizer.encode(text) + bytes(4) for text in TEXTS)
    pieces["doc"] = pieces.doc_id.fillna(-1)
    got = [b"".join(own.sort_values("start").ids) for _, own in pieces.groupby("doc")]
    assert sorted(got) == want
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        lengths = own.ids.str.len() // 4
        assert own.offset.tolist() == (lengths.cumsum() - lengths).tolist()
        assert lengths.sum() <= 1024
    assert pack_documents(docs.limit(0), path).isEmpty()


def test_token_file_reads_single_documents_and_notices_damage():
    sink = io.BytesIO()
    writer = TokenWriter(sink, frame_bytes=64)
    bodies = [np.arange(n, dtype="<u4").tobytes() for n in (0, 3, 50, 1)]
    for n, ids in enumerate(bodies):
        writer.add(n if n else None, ids)
    writer.finish()
    data = sink.getvalue()
    tokens = TokenFile(pa.BufferReader(data))
    assert [tokens.read(n) for n in (2, 0, 3, 1)] == [bodies[n] for n in (2, 0, 3, 1)]
    tokens = TokenFile(pa.BufferReader(data))
    tokens.checksums = tokens.checksums + 1
    with pytest.raises(ValueError):
        tokens.read(2)


def test_token_files_hold_all_documents_in_order(spark, docs, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    manifest = write_token_files(docs, str(tmp_path / "tokens"), path)
    back = read_token_files(manifest, str(tmp_path / "tokens")).toPandas().sort_values("start")
    assert back.doc_id.fillna(-1).is_monotonic_increasing
    tokenizer = WordMemoTokenizer(path)
    order = [4, *(n for n in range(len(TEXTS)) if n != 4)]
    assert back.ids.tolist() == [tokenizer.encode(TEXTS[n]) + b"\1\0\0\0" for n in order]


def test_shards_match_the_mixture(spark):
    rows = spark.range(103).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("source"), F.lit(1).alias("shard_size")
    )
    placed = interleave_sources(rows, 10).toPandas()
    counts = placed.groupby("shard").size()
    assert len(placed) == 103 and counts.max() - counts.min() <= 1
    assert all(sorted(own) == list(range(len(own))) for _, own in placed.groupby("shard").slot)
    hot = placed[placed.source == "hot"].groupby("shard").size()
    assert hot.max() - hot.min() <= 2
    assert interleave_sources(rows.limit(0), 10).isEmpty()
