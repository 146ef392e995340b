"""Token files of independent zstandard frames that can be read in part.

A file holds the ids of its documents as one stream of little-endian unsigned
32-bit integers, cut into frames of equal size.  Each frame is compressed on its
own.  Two skippable frames follow: the documents' ids and lengths, and the
seek table with each frame's compressed size, plain size and checksum (the low
half of XXH64), as the zstandard seekable format lays it out.  An ordinary
decompressor gives the whole stream; ``TokenFile`` decompresses only the frames
of the documents asked for.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.chunks import text_chunks
from leadscope.llm.tokens import load_tokenizer
from leadscope.session import new_run_folder

# Magic numbers of the zstandard seekable format.
SKIPPABLE, SEEK_TABLE, SEEK_TABLE_END = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
NO_ID = -(2**63)


class TokenWriter:
    """Write documents one after another; memory holds one frame and the document list."""

    def __init__(self, sink, frame_bytes: int = 1 << 18, level: int = 3):
        self.sink, self.frame_bytes = sink, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.waiting = bytearray()
        self.frames: list[tuple[int, int, int]] = []
        self.docs: list[tuple[int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((NO_ID if doc_id is None else doc_id, len(ids) // 4))
        self.waiting += ids
        while len(self.waiting) >= self.frame_bytes:
            self._frame(bytes(self.waiting[: self.frame_bytes]))
            del self.waiting[: self.frame_bytes]

    def _frame(self, plain: bytes) -> None:
        packed = self.compressor.compress(plain)
        self.sink.write(packed)
        self.frames.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

    def finish(self) -> None:
        if self.waiting:
            self._frame(bytes(self.waiting))
        index = self.compressor.compress(np.array(self.docs, "<i8").tobytes())
        self.sink.write(struct.pack("<II", SKIPPABLE, len(index)) + index)
        table = b"".join(struct.pack("<III", *frame) for frame in self.frames)
        table += struct.pack("<IBI", len(self.frames), WITH_CHECKSUMS, SEEK_TABLE_END)
        self.sink.write(struct.pack("<II", SEEK_TABLE, len(table)) + table)


class TokenFile:
    """Read documents of one file by their number in it."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        count, _, magic = struct.unpack("<IBI", self._bytes(size - 9, 9))
        if magic != SEEK_TABLE_END:
            raise ValueError("no seek table at the end of the file")
        table = np.frombuffer(self._bytes(size - 9 - 12 * count, 12 * count), "<u4").reshape(-1, 3)
        self.at = np.concatenate([[0], np.cumsum(table[:, 0], dtype=np.int64)])
        self.plain_at = np.concatenate([[0], np.cumsum(table[:, 1], dtype=np.int64)])
        self.checksums = table[:, 2]
        _, length = struct.unpack("<II", self._bytes(int(self.at[-1]), 8))
        index = zstandard.ZstdDecompressor().decompress(self._bytes(int(self.at[-1]) + 8, length))
        docs = np.frombuffer(index, "<i8").reshape(-1, 2)
        self.doc_ids, self.counts = docs[:, 0], docs[:, 1]
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])
        self.last: tuple[int, bytes] = (-1, b"")

    def _bytes(self, at: int, length: int) -> bytes:
        self.source.seek(at)
        return self.source.read(length)

    def _frame(self, n: int) -> bytes:
        if self.last[0] != n:
            packed = self._bytes(int(self.at[n]), int(self.at[n + 1] - self.at[n]))
            plain = zstandard.ZstdDecompressor().decompress(packed)
            if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.checksums[n]:
                raise ValueError(f"frame {n} doesn't match its checksum")
            self.last = (n, plain)
        return self.last[1]

    def read(self, number: int) -> bytes:
        """The ids of one document; only the frames that it touches are decompressed."""
        start, end = 4 * int(self.starts[number]), 4 * int(self.starts[number + 1])
        parts = []
        n = int(np.searchsorted(self.plain_at, start, "right")) - 1
        while start < end:
            base = int(self.plain_at[n])
            part = self._frame(n)[start - base : end - base]
            parts.append(part)
            start += len(part)
            n += 1
        return b"".join(parts)


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Encode ``doc_id, text`` and write one file per task below ``folder``, in ascending doc_id order.

    ``folder`` must be visible to all executors.  A task writes under a name of
    its own and renames the finished file, so repeated attempts leave one whole
    file.  Returns the manifest: ``path``, ``part`` (the files' order), ``docs``
    and ``start`` (ids in the files before it).

    Null and empty texts are written as ``end_id`` alone; a null doc_id comes
    first and is read back as null; repeated rows are written once each.
    """
    schema = pa.schema([("path", pa.string()), ("part", pa.int64()), ("docs", pa.int64()), ("ids", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        files, root = fs.FileSystem.from_uri(folder)
        tokenizer, end = load_tokenizer(tokenizer_path), end_id.to_bytes(4, "little")
        files.create_dir(root, recursive=True)
        path, own = f"{root}/tokens-{part:06d}.zst", f"{root}/.{uuid.uuid4().hex}"
        with files.open_output_stream(own, compression=None) as sink:
            writer = TokenWriter(sink)
            for chunk in text_chunks(batches):
                for doc_id, text in zip(chunk.column("doc_id").to_pylist(), chunk.column("text").to_pylist()):
                    writer.add(doc_id, tokenizer.encode(text) + end)
            writer.finish()
        files.move(own, path)
        counts = [n for _, n in writer.docs]
        yield pa.RecordBatch.from_pylist(
            [{"path": os.path.basename(path), "part": part, "docs": len(counts), "ids": sum(counts)}], schema
        )

    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    # Writing happens here, once; the manifest has a row per file.
    files = ordered.mapInArrow(write, "path string, part long, docs long, ids long").toArrow()
    files = files.sort_by("part")
    before = pc.subtract(pc.cumulative_sum(files["ids"]), files["ids"]) if files.num_rows else files["ids"]
    manifest = files.set_column(3, "start", before)
    return docs.sparkSession.createDataFrame(manifest.to_pandas(), "path string, part long, docs long, start long")


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files of a manifest."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(f"{root}/{row['path']}") as source:
                    tokens = TokenFile(source)
                    for first in range(0, len(tokens.counts), 1000):
                        numbers = range(first, min(first + 1000, len(tokens.counts)))
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array([None if tokens.doc_ids[n] == NO_ID else int(tokens.doc_ids[n]) for n in numbers], pa.int64()),
                                pa.array([row["start"] + int(tokens.starts[n]) for n in numbers], pa.int64()),
                                pa.array([tokens.read(n) for n in numbers], pa.binary()),
                            ],
                            schema=schema,
                        )

    return manifest.select("path", "start").mapInArrow(read, "doc_id long, start long, ids binary")


def token_file_round_trip(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all ``documents`` as token files in a new shared folder and report what reading them gives.

    ``tokenizer_path`` defaults to the word-level BPE file in the folder named
    by TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    target = new_run_folder(spark, "token-files")
    manifest = write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), target, path)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return read_token_files(manifest.repartition(tasks, "part"), target).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )
