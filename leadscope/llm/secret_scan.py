"""Find secrets in texts: by their look, and by what encoded text holds.

Assignments to names such as ``password``, access key ids and long hexadecimal
strings are reported as they stand.  Encoded text is decoded first and only
reported if it has the structure of a secret: a private key whose nested lengths
all fit, or a signed token whose header names its algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.chunks import text_chunks

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
BASE_KINDS = ("assign", "access", "hex")

# Base64 of '{"' or '{' with white space, up to the second dot and the signature after it.
TOKEN = re.compile(r"(?<![\w-])(e[wy][\w-]{6,})\.([\w-]+)\.([\w-]*)", re.ASCII)
# Base64 of a DER sequence or of an OpenSSH key, over any number of lines.
KEY = re.compile(r"(?<![A-Za-z0-9+/])(?:M[A-P]|b3BlbnNza)[A-Za-z0-9+/]{14,}(?:\r?\n[A-Za-z0-9+/]+)*={0,2}")
HEX_KEY = re.compile(r"(?<![0-9A-Fa-f])30[0-9A-Fa-f]{38,}")
OPENSSH = b"openssh-key-v1\0"

INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30


def der_end(data: bytes, start: int) -> tuple[int, int] | None:
    """Where the content of the DER element at ``start`` begins and ends, if it lies within ``data``."""
    if start + 2 > len(data):
        return None
    size, begin = data[start + 1], start + 2
    if size > 0x80:
        width = size - 0x80
        size = int.from_bytes(data[begin : begin + width], "big")
        begin += width
        if width > 4 or size < 0x80:
            return None
    elif size == 0x80:
        return None
    return (begin, begin + size) if begin + size <= len(data) else None


def der_elements(data: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    """Tag, begin and end of the elements that fill ``data[start:end]`` exactly; none if they don't."""
    found = []
    while start < end:
        at = der_end(data, start)
        if at is None or at[1] > end:
            return []
        found.append((data[start], *at))
        start = at[1]
    return found


def private_key_size(data: bytes) -> int:
    """How many bytes a private key at the start of ``data`` takes, 0 if there is none.

    Knows PKCS #1 (version and at least five numbers), PKCS #8 (version, algorithm, key),
    SEC 1 (version 1, key) and OpenSSH's format.
    """
    if data.startswith(OPENSSH):
        return openssh_size(data)
    whole = der_end(data, 0) if data[:1] == b"\x30" else None
    if whole is None:
        return 0
    parts = der_elements(data, *whole)
    tags = [tag for tag, _, _ in parts]
    if len(parts) < 2 or tags[0] != INTEGER or data[parts[0][1] : parts[0][2]] not in (b"\0", b"\1"):
        return 0
    numbers = len(tags) >= 6 and set(tags[:6]) == {INTEGER}
    elliptic = tags[1] == OCTETS and data[parts[0][1]] == 1
    wrapped = False
    if tags[1:3] == [SEQUENCE, OCTETS]:
        algorithm = der_elements(data, *parts[1][1:])
        wrapped = bool(algorithm) and algorithm[0][0] == OBJECT_ID
    return whole[1] if numbers or elliptic or wrapped else 0


def openssh_size(data: bytes) -> int:
    """Size of an OpenSSH key: three strings, a count, that many public keys and the private part."""
    at = len(OPENSSH)
    strings, count = 3, 0
    while strings:
        if at + 4 > len(data):
            return 0
        at += 4 + int.from_bytes(data[at : at + 4], "big")
        strings -= 1
        if not strings and not count:
            count = int.from_bytes(data[at : at + 4], "big")
            strings, at = count + 1, at + 4
            if not 0 < count < 100:
                return 0
    return at if at <= len(data) else 0


def decoded_json(part: str) -> dict:
    """The JSON object in unpadded base64, or an empty one."""
    try:
        value = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return {}
    return value if isinstance(value, dict) else {}


def encoded_keys(text: str) -> Iterator[tuple[str, int, int]]:
    """Private keys in base64 or hexadecimal.  A key ends where its own lengths say, whatever follows."""
    for match in KEY.finditer(text):
        letters = re.sub(r"[\r\n=]", "", match[0])
        if len(letters) % 4 == 1:
            letters = letters[:-1]
        size = private_key_size(base64.b64decode(letters + "=" * (-len(letters) % 4)))
        if size:
            needed, end = -(-size * 4 // 3), match.start()
            for line in re.finditer(r"[A-Za-z0-9+/]+", match[0]):
                end = match.start() + line.start() + min(needed, len(line[0]))
                needed -= len(line[0])
                if needed <= 0:
                    break
            while text[end : end + 1] == "=":
                end += 1
            yield "private_key", match.start(), end
    for match in HEX_KEY.finditer(text):
        size = private_key_size(binascii.unhexlify(match[0][: len(match[0]) // 2 * 2]))
        if size:
            yield "private_key", match.start(), match.start() + 2 * size


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of all secrets by start, then in the order of kinds."""
    spans = []
    lower = text.encode("utf-8", "replace").lower()
    if any(name.encode() in lower for name in NAMES):
        spans += [("assign", *match.span()) for match in ASSIGN.finditer(text) if len(match[2]) >= 6]
    spans += [("access", *match.span()) for match in ACCESS.finditer(text)]
    spans += [("hex", *match.span()) for match in HEX.finditer(text)]
    if "ey" in text or "ew" in text:
        spans += [
            ("signed_token", *match.span())
            for match in TOKEN.finditer(text)
            if isinstance(decoded_json(match[1]).get("alg"), str) and decoded_json(match[2])
        ]
    spans += encoded_keys(text)
    kinds = (*BASE_KINDS, "signed_token", "private_key")
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, secrets`` for every row of ``docs``; secrets are ``kind, start, end`` in code points.

    Null and empty texts have none, repeated rows are scanned once each, other
    columns are ignored, and an empty table gives no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for chunk in text_chunks(batches):
            found = [
                [dict(zip(("kind", "start", "end"), span)) for span in find_spans(text or "")]
                for text in chunk.column("text").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(found, pa.list_(item))], ["doc_id", "secrets"])

    schema = f"doc_id {kind}, secrets array<struct<kind: string, start: long, end: long>>"
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(scan, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all ``documents``: counts, all spans as text, and a digest of those found by their look."""
    found = scan_secrets(spark.read.parquet(f"{folder}/documents.parquet"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    plain = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))
