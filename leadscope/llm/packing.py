"""Pack tokenised documents into sequences of equal length by multiway differencing.

Documents are cut into full sequences and a remainder.  The remainders of a
block of documents are then spread over windows with the Karmarkar-Karp method:
every piece starts as a partition of its own, and the two partitions with the
largest imbalance are merged, the fullest window of one with the emptiest of the
other, until one partition is left.  Its windows are nearly equal.  If one of
them exceeds the capacity, the block is partitioned again with one window more.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.chunks import text_chunks
from leadscope.llm.tokens import load_tokenizer

PIECE_SCHEMA = (
    "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
)


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread the items over ``windows`` groups of nearly equal total size.

    Returns the item numbers of each group.  A partial partition is a list of
    (total less the smallest total, items), fullest window first; windows
    without any excess and items aren't stored.
    """
    heap = [(-size, n, [(size, [n])]) for n, size in enumerate(sizes)]
    heapq.heapify(heap)
    turn = len(sizes)
    while len(heap) > 1:
        _, _, one = heapq.heappop(heap)
        _, _, two = heapq.heappop(heap)
        # The fullest of one meets the emptiest of two; windows beyond both lists are empty.
        overlap = max(0, len(one) + len(two) - windows)
        kept = len(one) - overlap
        both = [
            (a + b, x + y) for (a, x), (b, y) in zip(one[kept:], reversed(two[len(two) - overlap :]))
        ]
        merged = sorted(one[:kept] + both + two[: len(two) - overlap], key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == windows else 0
        if least:
            merged = [(total - least, items) for total, items in merged]
        spread = merged[0][0] - (merged[-1][0] if len(merged) == windows else 0)
        heapq.heappush(heap, (-spread, turn, merged))
        turn += 1
    return [items for _, items in heap[0][2]] if heap else []


def fill_windows(sizes: list[int], capacity: int) -> list[list[int]]:
    """Groups of items, none larger than ``capacity``; the count rises until all fit."""
    windows = -(-sum(sizes) // capacity)
    while True:
        groups = difference(sizes, windows)
        if all(sum(sizes[n] for n in group) <= capacity for group in groups):
            return groups
        windows += 1


class Block:
    """The pieces of some documents, on their way into sequences."""

    def __init__(self, length: int, longest_piece: int):
        self.length, self.longest_piece = length, longest_piece
        self.full: list[tuple] = []
        self.rest: list[tuple] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        """Cut off full sequences, then halve a remainder that is longer than a piece may be."""
        tokens, start = len(ids) // 4, 0
        while tokens - start >= self.length:
            self.full.append((doc_id, start, ids[4 * start : 4 * (start + self.length)], tokens))
            start += self.length
        parts = -(-(tokens - start) // self.longest_piece)
        for n in range(parts):
            end = start + -(-(tokens - start) // (parts - n))
            self.rest.append((doc_id, start, ids[4 * start : 4 * end], tokens))
            start = end

    def shed(self) -> None:
        """Take out the tokens that no full window could hold, as sequences of a power of two.

        Such sequences need no padding, so a block with few tokens wastes as
        little as a large one.
        """
        target = self.length - self.length // 256
        spare = sum(len(piece[2]) // 4 for piece in self.rest) % target
        self.rest.sort(key=lambda piece: -len(piece[2]))
        size = self.length // 2
        while size >= 16:
            if spare >= size:
                at = next((n for n, piece in enumerate(self.rest) if len(piece[2]) // 4 >= size), None)
                if at is not None:
                    doc_id, start, ids, tokens = self.rest.pop(at)
                    self.full.append((doc_id, start, ids[: 4 * size], tokens))
                    if len(ids) > 4 * size:
                        self.rest.append((doc_id, start + size, ids[4 * size :], tokens))
                        self.rest.sort(key=lambda piece: -len(piece[2]))
                    spare -= size
                    continue
            size //= 2

    def sequences(self) -> Iterator[list[tuple]]:
        """Each sequence's pieces in order."""
        self.shed()
        yield from ([piece] for piece in self.full)
        sizes = [len(piece[2]) // 4 for piece in self.rest]
        for group in fill_windows(sizes, self.length):
            yield [self.rest[n] for n in group]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    length: int = 1024,
    end_id: int = 0,
    block_pieces: int = 512,
    longest_piece: int = 256,
    remembered_words: int = 2_000_000,
) -> DataFrame:
    """Tokenise ``doc_id, text`` and pack everything into sequences of at most ``length`` ids.

    Returns one row per piece: its document, its ``start`` there in ids, the
    ``ids`` as little-endian unsigned 32-bit bytes, the document's count of ids
    with the closing ``end_id``, and the piece's place (``sequence_id``,
    ``offset``).  Each task packs its own documents in blocks of
    ``block_pieces`` remainders, so nothing is shuffled and memory is bounded.
    Python workers keep the ids of up to ``remembered_words`` words, about 200 MB a million.

    A null text counts as empty: its document is its ``end_id`` alone.  A null
    doc_id is kept as null.  Repeated rows are packed once each.  An empty
    table gives no rows.  Other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer = load_tokenizer(tokenizer_path, remembered_words)
        end = end_id.to_bytes(4, "little")
        schema = pa.schema(
            [(name, pa.binary() if name == "ids" else pa.int64()) for name in
             ("doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset")]
        )
        sequence = TaskContext.get().partitionId() << 33

        def rows(block: Block) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for pieces in block.sequences():
                offset = 0
                for doc_id, start, ids, tokens in pieces:
                    out.append((doc_id, start, ids, tokens, sequence, offset))
                    offset += len(ids) // 4
                sequence += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in zip(zip(*out), schema)], schema=schema
            )

        block = Block(length, longest_piece)
        for chunk in text_chunks(batches):
            for doc_id, text in zip(chunk.column("doc_id").to_pylist(), chunk.column("text").to_pylist()):
                block.add(doc_id, tokenizer.encode(text) + end)
                if len(block.rest) >= block_pieces or len(block.full) >= 4 * block_pieces:
                    yield rows(block)
                    block = Block(length, longest_piece)
        if block.rest or block.full:
            yield rows(block)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECE_SCHEMA)


def packed_pieces(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every piece of every document of ``documents`` lies in the packed sequences.

    The ids themselves are summed up by their crc32.  ``tokenizer_path``
    defaults to the byte-level BPE file in the folder named by TOKENIZER_DIR.
    """
    import os

    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), path)
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
