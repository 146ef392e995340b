"""Near-duplicate documents by BagMinHash signatures of their word shingles.

A document is a bag of five-word shingles, weighted by how often each occurs.
Every shingle runs Poisson processes over its weight, cut into the levels 1, 2,
4, 8 and so on.  Points arrive in order of time, each belongs to one signature
component, and a component keeps its earliest point.  Two documents agree in a
component with a probability equal to their weighted Jaccard similarity.  Since
only the earliest points matter, a signature takes about one point per shingle,
not one per shingle and component.

Signatures are cut into bands.  Documents that agree in a whole band are
candidates, and their shingle bags are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.chunks import staged, text_chunks
from leadscope.llm.components import components
from leadscope.llm.words import mixed, split_words, window_hashes, window_owners

STEP = np.uint64(0x9E3779B97F4A7C15)
SKETCH_WORDS = 16  # 64 bits each


def shingle_bags(texts: list[str | None], span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner (text number), hash and count of every distinct shingle, in order of owner.

    Words are compared in lower case.  A text with fewer words than ``span`` has
    one shingle of all its words; without a word it has none.
    """
    words = split_words(texts)
    hashes = words.hashes(str.lower)
    first, owner = window_owners(words.starts, span)
    keys = window_hashes(hashes, range(span))[first] if len(first) else np.zeros(0, np.uint64)
    short = np.flatnonzero((words.counts > 0) & (words.counts < span))
    whole = [
        window_hashes(hashes[words.starts[n] : words.starts[n + 1]], range(words.counts[n]))[0] for n in short
    ]
    owner = np.concatenate([owner, short])
    keys = np.concatenate([keys, np.array(whole, np.uint64)])
    order = np.lexsort((keys, owner))
    owner, keys = owner[order], keys[order]
    new = np.flatnonzero((np.diff(owner, prepend=-1) != 0) | np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return owner[new], keys[new], np.diff(new, append=len(keys))


def signatures(owner: np.ndarray, keys: np.ndarray, counts: np.ndarray, texts: int, size: int) -> np.ndarray:
    """BagMinHash signatures: a row of ``size`` arrival times per text (infinite without shingles)."""
    weight = np.bincount(owner, weights=counts, minlength=texts)
    found = np.full((texts, size), np.inf)
    # Levels: (0, 1], (1, 2], (2, 4], ...; a count takes part in all that begin below it.
    parts = [(np.arange(len(keys)), 0, 1)]
    low = 1
    while len(counts) and low < counts.max():
        parts.append((np.flatnonzero(counts > low), low, low))
        low *= 2
    element = np.concatenate([part for part, _, _ in parts])
    base = np.concatenate([np.full(len(part), low, np.float64) for part, low, _ in parts])
    width = np.concatenate([np.full(len(part), width, np.float64) for part, _, width in parts])
    seed = mixed(keys[element] + mixed(base.astype(np.uint64) + np.uint64(1)))
    open_texts = weight > 0
    # Long enough for every component to get a point in most texts; doubled for the rest.
    horizon = size * (np.log(size) + 3) / np.maximum(weight, 1)
    while open_texts.any():
        active = np.flatnonzero(open_texts[owner[element]])
        time, state = np.zeros(len(active)), seed[active]
        while len(active):
            state = state + STEP
            draw = mixed(state)
            time = time - np.log1p(-((draw >> np.uint64(11)) * 2.0**-53)) / width[active]
            text = owner[element[active]]
            alive = time <= horizon[text]
            active, time, state, draw, text = active[alive], time[alive], state[alive], draw[alive], text[alive]
            more = mixed(draw + STEP)
            level = base[active] + (more >> np.uint64(32)) * 2.0**-32 * width[active]
            counted = level < counts[element[active]]
            component = (more & np.uint64(0xFFFFFFFF)) % np.uint64(size)
            np.minimum.at(found, (text[counted], component[counted].astype(np.int64)), time[counted])
        open_texts &= np.isinf(found).any(axis=1)
        horizon = horizon * 2
    return found


def flat_bags(texts: list[str | None], span: int) -> list[np.ndarray]:
    """Each text's bag as a set of 32-bit numbers, where the n-th time of a shingle is an element of its own."""
    owner, keys, counts = shingle_bags(texts, span)
    ends = np.cumsum(counts)
    time = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)
    elements = (mixed(np.repeat(keys, counts) + time.astype(np.uint64) * STEP) >> np.uint64(32)).astype(np.uint32)
    starts = np.searchsorted(np.repeat(owner, counts), np.arange(len(texts) + 1))
    return [elements[start:end].view(np.int32) for start, end in zip(starts, starts[1:])]


def _measure(bands: int, rows: int, span: int):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            texts = chunk.column("text").to_pylist()
            found = signatures(*shingle_bags(texts, span), len(texts), bands * rows)
            values = mixed(found.view(np.uint64)).reshape(len(texts), bands, rows)
            keys = np.arange(bands, dtype=np.uint64)[None, :] + np.zeros((len(texts), 1), np.uint64)
            for row in range(rows):
                keys = mixed(keys + values[:, :, row] + STEP)
            full = np.isfinite(found[:, 0])
            content = [xxhash.xxh3_128_digest(" ".join((text or "").lower().split())) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    chunk.column("doc_id"),
                    pa.array(content, pa.binary()),
                    pa.array([x if ok else [] for x, ok in zip(keys.view(np.int64), full)], pa.list_(pa.int64())),
                ],
                names=["doc_id", "content", "bands"],
            )

    return measure


def parity_sketch(bag: np.ndarray) -> np.ndarray:
    """Which of 1,024 bits an odd number of the bag's elements fall on.

    The sketches of two bags differ in at most as many bits as the bags differ
    in elements, since what they have in common cancels out.
    """
    bits = 64 * SKETCH_WORDS
    return np.packbits(np.bincount(bag & (bits - 1), minlength=bits) & 1).view(np.int64)


def _bags(texts: DataFrame, span: int) -> DataFrame:
    """``node, bag, sketch`` of ``doc_id, text``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            bags = flat_bags(chunk.column("text").to_pylist(), span)
            sketches = pa.array([parity_sketch(bag) for bag in bags], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(bags, pa.list_(pa.int32())), sketches], names=["node", "bag", "sketch"]
            )

    return texts.mapInArrow(cut, "node long, bag array<int>, sketch array<long>")


def _similar_pairs(pairs: DataFrame, bags: DataFrame, least: float) -> DataFrame:
    """The ``a, b`` pairs whose bags have a weighted Jaccard similarity of at least ``least``."""
    left, right = (bags.select(F.col("node").alias(x), F.col("bag").alias(f"bag_{x}")) for x in "ab")
    common = F.size(F.array_intersect("bag_a", "bag_b"))
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .where(common >= (F.size("bag_a") + F.size("bag_b") - common) * F.lit(least))
        .select("a", "b")
    )


def _profiles(bags: DataFrame) -> DataFrame:
    """``node, size, shared, sketch``: how large a bag is, how much of it occurs in other bags too, its sketch.

    A node with several bags gets its smallest size, all that they share and no
    sketch, so that the limits drawn from them hold for each.
    """
    elements = bags.select("node", F.explode("bag").alias("element"))
    lone = (
        elements.groupBy("element")
        .agg(F.count(F.lit(1)).alias("times"), F.min("node").alias("node"))
        .where("times = 1")
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("lone"))
    )
    sizes = bags.groupBy("node").agg(
        F.min(F.size("bag")).alias("size"),
        F.sum(F.size("bag")).alias("total"),
        F.when(F.count(F.lit(1)) == 1, F.first("sketch")).alias("sketch"),
    )
    shared = F.col("total") - F.coalesce("lone", F.lit(0))
    return sizes.join(lone, "node", "left").select("node", "size", shared.alias("shared"), "sketch")


def _may_be_similar(least: float) -> F.Column:
    """False for a member and a centre whose profiles rule out a similarity of ``least``."""
    sizes = F.col("size") + F.col("centre.size")
    common = F.least("shared", "centre.shared")
    apart = sum(
        F.bit_count(F.col("sketch")[n].bitwiseXOR(F.col("centre.sketch")[n])) for n in range(SKETCH_WORDS)
    )
    # Bags of similarity s differ in (1 - s) / (1 + s) of their elements; the small term allows for rounding.
    near = apart <= sizes * F.lit((1 - least) / (1 + least) + 1e-9)
    return (common >= (sizes - common) * F.lit(least)) & F.coalesce(near, F.lit(True))


def _links(members: DataFrame, bags: DataFrame, least: float) -> DataFrame | None:
    """``node, component`` of all documents that are linked within the ``bucket, node`` members.

    Comparing all pairs of a bucket would take quadratic time for a large group
    of copies.  Instead, some centres of each bucket are compared with all of its
    members that aren't yet connected with them.  A centre is then done with and
    leaves the bucket.  This goes on, with more centres each time, until what is
    left of every bucket is connected, so that no link between two components is
    missed.

    Two bags have at most as much in common as either shares with any bag at all,
    and differ in at least as many elements as their sketches differ in bits.
    Where that rules out ``least``, the bags aren't compared; this leaves out most
    pairs of copies that were each changed in places of their own.
    """
    members = members.join(_profiles(bags), "node").where(F.col("shared") >= F.col("size") * F.lit(least))
    buckets = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("members"))
    reach = members.join(buckets, "bucket").groupBy("node").agg(F.sum("members").alias("reach"))
    members = staged(members.join(reach, "node"), "comparable")
    links, placed, centres = None, None, 1
    while True:
        if placed is None:
            now = members.withColumn("component", F.col("node"))
        else:
            now = members.join(placed, "node", "left").withColumn("component", F.coalesce("component", "node"))
        parted = now.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        members = staged(now.join(parted.where("low <> high").select("bucket"), "bucket"), "bucket-members")
        if members.isEmpty():
            return placed
        # The node of each slot that meets most others is a centre: of a group of
        # copies it is the one closest to their original.  Slots don't depend on the
        # bucket, so buckets with the same members have the same centres.
        chosen = (
            members.groupBy("bucket", F.pmod(F.xxhash64("node"), F.lit(centres)).alias("slot"))
            .agg(F.max(F.struct("reach", "node", "component", "size", "shared", "sketch")).alias("centre"))
            .select("bucket", "centre")
        )
        pairs = (
            members.join(chosen, "bucket")
            .where("component <> centre.component")
            .where(_may_be_similar(least))
            .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b"))
            .distinct()
        )
        found = staged(_similar_pairs(pairs, bags, least), "links")
        if not found.isEmpty():
            links = found if links is None else links.unionByName(found)
            placed = components(links)
        done = chosen.select("bucket", "centre.node")
        members = members.join(done, ["bucket", "node"], "left_anti").drop("component")
        centres *= 64


def near_duplicates(docs: DataFrame, least: float = 0.8, span: int = 5, bands: int = 20, rows: int = 5) -> DataFrame:
    """``doc_id, class_id`` for every ``doc_id, text``: near copies share a class.

    Classes are connected by pairs whose weighted Jaccard similarity of
    ``span``-word shingles is at least ``least``; class_id is the smallest doc_id.
    With the default bands, a pair at 0.8 is missed with a chance of 0.04 %, and
    more similar ones far more rarely.

    Texts that are equal but for case and white space are one class from the
    start, and only one of them goes on.  So are all texts without a word, null
    or empty.  Rows that repeat a doc_id share a class; one whose text only
    occurs with null ids has a null class.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    measured = staged(
        texts.mapInArrow(_measure(bands, rows, span), "doc_id long, content binary, bands array<long>"), "signatures"
    )
    first = staged(
        measured.groupBy("content").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")), "distinct-texts"
    )
    placed_in = first.where("node is not null").select("node", F.explode("bands").alias("bucket"))
    shared = placed_in.groupBy("bucket").agg(F.min("node").alias("_low"), F.max("node").alias("_high")).where("_low <> _high")
    members = staged(placed_in.join(shared.select("bucket"), "bucket"), "candidates")
    involved = members.select(F.col("node").alias("doc_id")).distinct()
    placed = _links(members, staged(_bags(texts.join(involved, "doc_id"), span), "bags"), least)
    classes = measured.select("doc_id", "content").join(first.select("content", "node"), "content")
    if placed is not None:
        classes = classes.join(placed, "node", "left").withColumn("node", F.coalesce("component", "node"))
    return classes.select("doc_id", F.col("node").alias("class_id"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every one of the ``documents``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
