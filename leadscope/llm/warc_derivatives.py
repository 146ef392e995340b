"""Derive metadata and plain-text records from archived web responses.

Each response record gives two records that refer to it: ``metadata`` with the
page's title, links and headers (name and value pairs) as JSON, and ``conversion``
with its text.  Both keep the response's URI, date and payload digest, so that a derivative can
be traced to its source without reading it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.llm.chunks import text_chunks
from leadscope.llm.page_text import Page

RECORD_SCHEMA = "refers_to string, record_id string, warc_type string, target_uri string, headers map<string,string>, content string"


Headers = list[tuple[str, str]]


def split_headers(block: bytes) -> tuple[str, Headers, bytes]:
    """First line, all headers in order (repeated ones too, folded lines joined) and the rest after the empty line."""
    found = re.search(rb"\r?\n\r?\n", block)
    head, rest = (block[: found.start()], block[found.end() :]) if found else (block, b"")
    first, *lines = re.sub(r"\r?\n[ \t]+", " ", head.decode("utf-8", "replace")).splitlines() or [""]
    pairs = (line.partition(":") for line in lines if ":" in line)
    return first, [(name.strip(), value.strip()) for name, _, value in pairs], rest


def digest(data: bytes) -> str:
    """SHA-1 in base 32, the usual form of WARC digests."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def decompressed(body: bytes) -> bytes:
    """All members of a gzip or deflate body; what follows the last one is left out."""
    parts = []
    while body:
        member = zlib.decompressobj(47)
        try:
            parts.append(member.decompress(body))
        except zlib.error:
            if not parts:
                raise
            break
        body = member.unused_data
    return b"".join(parts)


def joined_chunks(body: bytes) -> bytes:
    """Put a chunked body together; one that holds no chunk sizes, as some archives store it, stays as it is."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]{1,8})[ \t]*(?:;[^\r\n]*)?\r?\n").match(body, at):
        length = int(size[1], 16)
        parts.append(body[size.end() : size.end() + length])
        at = size.end() + length
        if not length:
            break
        at += 2 if body[at : at + 2] == b"\r\n" else 1
    return b"".join(parts) if parts else body


def lower_names(headers: Headers) -> dict[str, str]:
    """Headers by name in lower case, since case means nothing there; of repeated ones the last."""
    return {name.lower(): value for name, value in headers}


def body_text(headers: Headers, body: bytes) -> str:
    """Undo the content encoding and the charset; undecodable bytes are replaced."""
    low = lower_names(headers)
    if low.get("content-encoding", "").lower() in ("gzip", "deflate"):
        try:
            body = decompressed(body)
        except zlib.error:
            pass
    charset = re.search(r"charset=[\"']?([\w-]+)", low.get("content-type", ""), re.I)
    try:
        return body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derive(record: bytes) -> list[dict]:
    """The two derived records of a response; none for records of another type."""
    _, source_headers, block = split_headers(record)
    warc = lower_names(source_headers)
    if warc.get("warc-type") != "response":
        return []
    length = warc.get("content-length", "")
    block = block[: int(length)] if length.isdigit() else block
    status, http, body = split_headers(block)
    source = warc.get("warc-record-id", "")
    if "chunked" in lower_names(http).get("transfer-encoding", "").lower():
        body = joined_chunks(body)
    html = body_text(http, body)
    page = Page(html, whole=True)
    payload_digest = warc.get("warc-payload-digest") or digest(body)
    about = {
        "title": " ".join("".join(page.title).split()),
        "links": page.links,
        "status": status,
        "http_headers": http,
        "source_headers": source_headers,
        "payload_digest": payload_digest,
    }
    contents = {
        "metadata": ("application/json", json.dumps(about, ensure_ascii=False)),
        "conversion": ("text/plain; charset=utf-8", page.text()),
    }
    out = []
    for kind, (content_type, content) in contents.items():
        data = content.encode("utf-8", "replace")
        headers = {
            "WARC-Type": kind,
            "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source}#{kind}').urn}>",
            "WARC-Refers-To": source,
            "WARC-Target-URI": warc.get("warc-target-uri", ""),
            "WARC-Date": warc.get("warc-date", ""),
            "WARC-Payload-Digest": payload_digest,
            "WARC-Block-Digest": digest(data),
            "Content-Type": content_type,
            "Content-Length": str(len(data)),
        }
        out.append(
            {
                "refers_to": source,
                "record_id": headers["WARC-Record-ID"],
                "warc_type": kind,
                "target_uri": headers["WARC-Target-URI"],
                "headers": list({name: value for name, value in headers.items() if value}.items()),
                "content": data.decode("utf-8"),
            }
        )
    return out


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two records per response in ``record`` (binary, one uncompressed WARC record each).

    Null, empty and non-response records give nothing.  Repeated responses give
    repeated records with the same ids, since ids are derived from the source's.
    """
    schema = pa.schema(
        [(name, pa.string()) for name in ("refers_to", "record_id", "warc_type", "target_uri")]
        + [("headers", pa.map_(pa.string(), pa.string())), ("content", pa.string())]
    )

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, "record"):
            rows = [row for record in chunk.column("record").to_pylist() if record for row in derive(record)]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return responses.select(F.col("record").cast("binary")).mapInArrow(build, RECORD_SCHEMA)


def write_warc_files(records: DataFrame, folder: str) -> DataFrame:
    """Write derived records as ``.warc.gz`` files, one per task, each record a gzip member of its own.

    ``folder`` must be visible to all executors; finished files are renamed into
    place, so repeated attempts leave one.  Returns ``path, records``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        path, own, count = f"{root}/derived-{TaskContext.get().partitionId():06d}.warc.gz", f"{root}/.{uuid.uuid4().hex}", 0
        with files.open_output_stream(own, compression=None) as sink:
            for batch in batches:
                for headers, content in zip(batch.column("headers").to_pylist(), batch.column("content").to_pylist()):
                    head = "".join(f"{name}: {value}\r\n" for name, value in headers)
                    record = f"WARC/1.1\r\n{head}\r\n{content}\r\n\r\n".encode()
                    sink.write(gzip.compress(record, mtime=0))
                    count += 1
        files.move(own, path)
        yield pa.RecordBatch.from_pylist([{"path": path, "records": count}])

    return records.select("headers", "content").mapInArrow(write, "path string, records long")
