"""Find benchmark passages in training documents, also if some of their words were changed.

A spaced seed hashes only the word positions that a fixed mask marks, so a
changed word at an ignored position doesn't hide a passage.  The hashes of test
items and documents are joined, and around each hit the two texts are
compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.chunks import staged, text_chunks
from leadscope.llm.words import mixed, split_words, window_hashes

# A mark stands for a word that is hashed, a dot for one that is ignored.
MASKS = ("##.##.##", "###..###", "#.##.#.##", "######")


def plain_word(word: str) -> str:
    """A word in lower case without the marks around it."""
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while end > start and not word[end - 1].isalnum():
        end -= 1
    return word[start:end].lower()


def seeds(hashes: np.ndarray, starts: np.ndarray, masks: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """All seed hashes of some texts, and the place of the first word of each."""
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    keys, places = [], []
    for mask in masks:
        # Each mask has keys of its own, whichever others are in use.
        number = int(mask.replace("#", "2").replace(".", "1"))
        found = window_hashes(hashes, [at for at, kind in enumerate(mask) if kind == "#"])
        inside = owner[: len(found)] == owner[len(mask) - 1 :] if len(found) else np.zeros(0, bool)
        keys.append(mixed(found[inside] + np.uint64(number)))
        places.append(np.flatnonzero(inside))
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(places)


def tolerant_overlap(document: np.ndarray, item: np.ndarray, shift: int, most_changed: float) -> tuple[int, int, int]:
    """Longest passage where item word n meets document word n + ``shift``.

    Returns its first item word, its length and how many of its words agree; at
    most ``most_changed`` of them differ.  It is the whole item if that has no
    more changed words, else a stretch that starts and ends on equal words.
    """
    first, last = max(0, -shift), min(len(item), len(document) - shift)
    if last <= first:
        return 0, 0, 0
    same = item[first:last] == document[first + shift : last + shift]
    equal = np.flatnonzero(same)
    if len(same) == len(item) and len(item) - len(equal) <= most_changed * len(item) + 1e-9:
        return 0, len(item), len(equal)
    if not len(equal):
        return 0, 0, 0
    # A stretch is allowed if the changed words it may have outweigh those it has.
    sums = np.concatenate([[0.0], np.cumsum(np.where(same, most_changed, most_changed - 1.0))])
    lowest = np.minimum.accumulate(sums[equal])
    # For each end, the first start from which the sum didn't fall.
    starts = equal[np.searchsorted(-lowest, -sums[equal + 1] - 1e-9)]
    longest = int(np.argmax(equal + 1 - starts))
    start, end = int(starts[longest]), int(equal[longest]) + 1
    return first + start, end - start, int(same[start:end].sum())


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    masks: tuple[str, ...] = MASKS,
    least_words: int = 13,
    most_changed: float = 0.2,
    filter_bits: int = 24,
) -> DataFrame:
    """Pairs of ``doc_id, text`` and ``item_id, text`` rows that share a passage.

    A passage is a stretch of at least ``least_words`` words, or of the whole
    item, with at most ``most_changed`` of its words replaced.  Returns ``doc_id, item_id, doc_word, item_word, words, same``:
    the longest passage of each pair, where it starts in both texts, its length
    and its count of equal words.

    Items with fewer words than the shortest mask are found by a hash of the whole item, so
    only without changed words.

    Documents are read once.  Their seeds first pass a bit table of the items'
    seeds, whose size is fixed, and only what is left is shuffled and joined, so
    the number of items isn't limited.  Null and empty texts share nothing, nor
    do short items without a letter or digit.
    Repeated items and documents are reported once per pair of ids.
    """
    shortest = min(map(len, masks))

    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            words = split_words(chunk.column("text").to_pylist())
            hashes = words.hashes(plain_word)
            no_word = split_words(["-"]).hashes(plain_word)[0]
            for n, item_id in enumerate(chunk.column("item_id").to_pylist()):
                own = hashes[words.starts[n] : words.starts[n + 1]]
                own_masks = masks
                if len(own) < shortest:
                    own_masks = ("#" * len(own),) if (own != no_word).any() else ()
                keys, places = seeds(own, np.array([0, len(own)]), own_masks)
                yield pa.RecordBatch.from_pylist(
                    [{"item_id": item_id, "item_words": own.view(np.int64), "seeds": [
                        {"seed": k, "item_at": p} for k, p in zip(keys.view(np.int64).tolist(), places.tolist())]}],
                    pa.schema([
                        ("item_id", pa.int64()), ("item_words", pa.list_(pa.int64())),
                        ("seeds", pa.list_(pa.struct([("seed", pa.int64()), ("item_at", pa.int64())]))),
                    ]),
                )

    tests = staged(
        items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            item_seeds, "item_id long, item_words array<long>, seeds array<struct<seed: long, item_at: long>>"
        ),
        "benchmark-seeds",
    )
    item_side = tests.select("item_id", F.explode("seeds").alias("at")).select("item_id", "at.seed", "at.item_at")
    place = F.shiftrightunsigned("seed", 64 - filter_bits)
    filled = (
        item_side.groupBy(F.shiftright(place, 6).alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - filter_bits}) & 63 as int))")).alias("bits"))
        .toPandas()
    )
    table = np.zeros(1 << (filter_bits - 6), np.uint64)
    table[filled["word"].to_numpy(np.int64)] = filled["bits"].to_numpy(np.int64).view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(table)
    # Documents are only searched for whole short items of lengths that occur.
    lengths = tests.select(F.size("item_words").alias("n")).where(F.col("n").between(1, shortest - 1)).distinct().collect()
    document_masks = (*masks, *("#" * row["n"] for row in lengths))

    def document_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches of documents around seeds that an item may have too."""
        known = shared.value
        schema = pa.schema([
            ("doc_id", pa.int64()), ("region", pa.int64()), ("doc_words", pa.list_(pa.int64())),
            ("seeds", pa.list_(pa.struct([("seed", pa.int64()), ("doc_at", pa.int64())]))),
        ])
        for chunk in text_chunks(batches):
            ids = chunk.column("doc_id").to_pylist()
            words = split_words(chunk.column("text").to_pylist())
            hashes = words.hashes(plain_word)
            keys, places = seeds(hashes, words.starts, document_masks)
            at = keys >> np.uint64(64 - filter_bits)
            hit = (known[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1
            keys, places = keys[hit], places[hit]
            order = np.argsort(places, kind="stable")
            keys, places = keys[order], places[order]
            texts = np.searchsorted(words.starts, places, "right") - 1
            # Hits of one text that lie within reach of each other share a region.
            new = (np.diff(texts, prepend=-1) != 0) | (np.diff(places, prepend=-1) > 2 * least_words)
            rows = []
            edges = np.flatnonzero(new)
            for start, end in zip(edges, [*edges[1:], len(places)]):
                text = texts[start]
                first = max(int(words.starts[text]), int(places[start]) - 2 * least_words)
                last = min(int(words.starts[text + 1]), int(places[end - 1]) + 2 * least_words)
                rows.append({
                    "doc_id": ids[text], "region": first - int(words.starts[text]),
                    "doc_words": hashes[first:last].view(np.int64),
                    "seeds": [{"seed": k, "doc_at": p} for k, p in
                              zip(keys[start:end].view(np.int64).tolist(), (places[start:end] - first).tolist())],
                })
            yield pa.RecordBatch.from_pylist(rows, schema)

    regions = staged(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(
            document_hits,
            "doc_id long, region long, doc_words array<long>, seeds array<struct<seed: long, doc_at: long>>",
        )
        .withColumn("row", F.monotonically_increasing_id()),
        "seed-hits",
    )
    alignments = (
        regions.select("row", F.explode("seeds").alias("at"))
        .select("row", "at.seed", "at.doc_at")
        .join(item_side, "seed")
        .select("row", "item_id", (F.col("doc_at") - F.col("item_at")).alias("shift"))
        .distinct()
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document, item = batch.column("doc_words"), batch.column("item_words")
            found = []
            for n, shift in enumerate(batch.column("shift").to_pylist()):
                own = item[n].values.to_numpy()
                at, length, same = tolerant_overlap(document[n].values.to_numpy(), own, shift, most_changed)
                found.append((at, length, same, 0 < min(least_words, len(own)) <= length))
            at, length, same, leak = (np.array(x) for x in zip(*found)) if found else [np.zeros(0, np.int64)] * 4
            doc_word = batch.column("region").to_numpy() + batch.column("shift").to_numpy() + at
            columns = [batch.column("doc_id"), batch.column("item_id"), *map(pa.array, (doc_word, at, length, same))]
            yield pa.RecordBatch.from_arrays(
                columns, names=["doc_id", "item_id", "doc_word", "item_word", "words", "same"]
            ).filter(pa.array(leak.astype(bool)))

    longest = F.max_by(F.struct("doc_word", "item_word", "words", "same"), F.struct("words", "same", -F.col("doc_word")))
    return (
        alignments.join(regions.drop("seeds"), "row")
        .join(tests.drop("seeds"), "item_id")
        .select("doc_id", "item_id", "region", "shift", "doc_words", "item_words")
        .mapInArrow(verify, "doc_id long, item_id long, doc_word long, item_word long, words long, same long")
        .groupBy("doc_id", "item_id")
        .agg(longest.alias("at"))
        .select("doc_id", "item_id", "at.*")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of ``benchmark`` in all ``documents``."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
