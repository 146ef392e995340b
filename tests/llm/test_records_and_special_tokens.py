"""Web-archive records as crawlers really write them, and texts that hold special tokens."""

from __future__ import annotations

import os

import numpy as np
import pytest
from leadscope.llm.tokens import load_tokenizer
from leadscope.llm.warc_derivatives import derive


def record(type_header: bytes, http: bytes, body: bytes) -> bytes:
    block = b"HTTP/1.1 200 OK\r\n" + http + b"\r\n\r\n" + body
    head = b"WARC/1.0\r\n" + type_header + b"\r\nwarc-record-id: <urn:uuid:1>\r\ncontent-length: %d\r\n\r\n" % len(block)
    return head + block + b"\r\n\r\n"


PAGE = "<html><head><title>Ü</title></head><body><p>First half, second half.</p></body></html>".encode()


@pytest.mark.parametrize("name", [b"WARC-Type", b"warc-type", b"Warc-TYPE"])
def test_header_names_have_no_case(name):
    metadata, text = derive(record(name + b": response", b"Content-Type: text/html", PAGE))
    assert metadata["refers_to"] == "<urn:uuid:1>" and text["content"] == "First half, second half."
    assert derive(record(name + b": request", b"Host: x", b"")) == []


def test_chunked_bodies_are_joined():
    chunks = b"20;note=1\r\n" + PAGE[:32] + b"\r\n" + b"%x\r\n" % (len(PAGE) - 32) + PAGE[32:] + b"\r\n0\r\n\r\n"
    whole = derive(record(b"WARC-Type: response", b"Content-Type: text/html", PAGE))
    for body in (chunks, PAGE):
        found = derive(record(b"WARC-Type: response", b"Transfer-Encoding: Chunked", body))
        assert found[1] == whole[1]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_special_tokens_in_a_text_keep_their_ids(name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    plain, memo = Tokenizer.from_file(path), load_tokenizer(path)
    special = next(iter(plain.get_added_tokens_decoder().values())).content
    for text in (f"One text.{special} Another one {special}", "One text. Another one", special, ""):
        want = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(memo.encode(text), "<u4").tolist() == want
