"""Mine hard negatives: rows of another label that score almost as high as an anchor's positives.

All rows are searched for a set of anchors.  The anchors of a block are joined in
a spanning tree of least total distance.  Once a row's score with an anchor is
known, its score with a child of that anchor can differ by the distance between the
two times the length of the row at most, so only rows whose bounds reach into
the wanted window are scored again.  Where vectors lie far apart, the bounds
exclude nothing and every row is scored.

Rows stay where they are and meet the anchors in blocks.  Each task keeps the best
rows it has seen, which also narrows the windows, and only those are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadscope.llm.chunks import staged

BLOCK_ANCHORS = 2048
CHUNK_ROWS = 2048

# Up to this many blocks are broadcast, about 1 MB each with 64 components; more are shuffled to slices of the rows.
MOST_BROADCAST = 32
SLICES = 64

BLOCK = "block long, ids binary, labels binary, vectors binary, parents binary, distances binary, lows binary, highs binary"
CHUNK = "row_ids binary, row_labels binary, row_vectors binary"
FOUND = "anchor_id long, place int, id long, score double"


def valid_vectors(rows: DataFrame) -> DataFrame:
    """``id, label, vector`` of the rows that have all of them, with finite components only."""
    vector = F.col("vector").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & finite).select(
        F.col("id").cast("long"), F.col("label").cast("long"), vector.alias("vector")
    )


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the vectors in which each follows its parent, the parents' places in it, and the distances to them."""
    count = len(vectors)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    nearest, parent = np.full(count, np.inf), np.zeros(count, np.int64)
    order, place = np.zeros(count, np.int64), np.zeros(count, np.int64)
    distances = np.zeros(count)
    at = 0
    for step in range(count):
        order[step], place[at], distances[step] = at, step, np.sqrt(nearest[at]) if step else 0
        nearest[at] = -1  # in the tree
        away = np.maximum(squares + squares[at] - 2 * (vectors @ vectors[at]), 0)
        closer = away < nearest
        nearest[closer], parent[closer] = away[closer], at
        at = int(np.argmin(np.where(nearest < 0, np.inf, nearest)))
    return order, place[parent[order]], distances


def _block(group: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(group["vector"].to_numpy())
    order, parents, distances = spanning_tree(vectors)
    windows = [np.array([[w[side] for w in row] for row in group["windows"]], float)[order] for side in ("low", "high")]
    ids, labels = (group[name].to_numpy(np.int64)[order] for name in ("id", "label"))
    parts = [ids, labels, vectors[order], parents, distances, *windows]
    return pd.DataFrame([[group["block"].iloc[0], *(part.tobytes() for part in parts)]], columns=[f.split()[0] for f in BLOCK.split(", ")])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CHUNK_ROWS):
            rows = batch.slice(start, CHUNK_ROWS)
            numbers = [rows.column("id").to_numpy(), rows.column("label").to_numpy(), rows.column("vector").flatten().to_numpy()]
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()]) for part in numbers], [f.split()[0] for f in CHUNK.split(", ")])


class Anchors:
    """The anchors of one block and the best rows found for each of their windows."""

    def __init__(self, row: dict, keep: int, same_label: bool):
        self.ids, self.labels, self.parents = (np.frombuffer(row[name], np.int64) for name in ("ids", "labels", "parents"))
        count = len(self.ids)
        self.vectors = np.frombuffer(row["vectors"]).reshape(count, -1)
        # Rounding must not exclude a row on the edge of a window.
        self.distances = np.frombuffer(row["distances"]) * (1 + 1e-9) + 1e-9
        self.lows, self.highs = (np.frombuffer(row[name]).reshape(count, -1) for name in ("lows", "highs"))
        self.keep, self.same_label = keep, same_label
        self.best = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))
        self.reached = np.full(self.lows.shape, -np.inf)
        depth = np.zeros(count, np.int64)
        for place in range(1, count):
            depth[place] = depth[self.parents[place]] + 1
        self.levels = np.split(np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1])

    def scores(self, rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per level its anchors, the rows' scores with them, and which of these are known exactly."""
        lengths = np.sqrt(np.einsum("ij,ij->i", rows, rows))[None, :]
        low, high = np.maximum(self.lows, self.reached).min(axis=1), self.highs.max(axis=1)
        above, least, most = np.zeros(len(self.ids), np.int64), None, None
        for level in self.levels:
            if least is None:
                wanted = np.ones((len(level), len(rows)), bool)
                lower = upper = np.zeros(wanted.shape)
            else:
                parents, reach = above[self.parents[level]], self.distances[level][:, None] * lengths
                lower, upper = least[parents] - reach, most[parents] + reach
                wanted = (upper >= low[level][:, None]) & (lower <= high[level][:, None])
            if wanted.mean() > 0.1:
                exact = self.vectors[level] @ rows.T
            else:
                exact = np.zeros(wanted.shape)
                anchor, row = np.nonzero(wanted)
                exact[anchor, row] = np.einsum("ij,ij->i", self.vectors[level][anchor], rows[row])
            least, most = np.where(wanted, exact, lower), np.where(wanted, exact, upper)
            above[level] = np.arange(len(level))
            yield level, exact, wanted

    def search(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        """Take the rows that are among the best of a window."""
        windows = self.lows.shape[1]
        found = [self.best]
        for level, exact, wanted in self.scores(rows):
            allowed = wanted & ((self.labels[level][:, None] == labels) == self.same_label) & (self.ids[level][:, None] != ids)
            low = np.maximum(self.lows[level], self.reached[level])
            allowed &= (exact >= low.min(axis=1)[:, None]) & (exact <= self.highs[level].max(axis=1)[:, None])
            anchor, row = np.nonzero(allowed)
            score = exact[anchor, row]
            for window in range(windows):
                inside = (score >= low[anchor, window]) & (score <= self.highs[level][anchor, window])
                found.append((level[anchor[inside]] * windows + window, score[inside], ids[row[inside]]))
        key, score, row_id = (np.concatenate(part) for part in zip(*found))
        order = np.lexsort((row_id, -score, key))
        key, score, row_id = key[order], score[order], row_id[order]
        rank = np.arange(len(key)) - np.searchsorted(key, key)
        last = rank == self.keep - 1
        self.reached.reshape(-1)[key[last]] = score[last]
        best = rank < self.keep
        self.best = key[best], score[best], row_id[best]

    def result(self) -> pa.RecordBatch:
        key, score, row_id = self.best
        anchor, window = np.divmod(key, self.lows.shape[1])
        columns = [pa.array(self.ids[anchor]), pa.array(window.astype(np.int32)), pa.array(row_id), pa.array(score)]
        return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in FOUND.split(", ")])


def best_in_windows(rows: DataFrame, anchors: DataFrame, keep: int, same_label: bool) -> DataFrame:
    """The ``keep`` rows with the highest scores in each window of each anchor.

    ``rows`` are valid vectors.  ``anchors`` have distinct ids and ``windows`` too, an array of
    ``low, high`` of one length for all.  Rows must have the anchor's label, or another one.  Returns anchor_id,
    place (of the window), id, score and rank (from 1, ties by id).
    """
    count = anchors.count()
    blocks = max(1, -(-count // BLOCK_ANCHORS))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    trees = staged(anchors.withColumn("block", block).groupBy("block").applyInPandas(_block, BLOCK), "anchor-trees")
    first = F.lit(0).cast("long")
    chunks = rows.mapInArrow(_chunks, CHUNK).withColumn("block", F.explode(F.sequence(first, first + blocks - 1)))
    if blocks <= MOST_BROADCAST:
        pairs = chunks.join(F.broadcast(trees), "block")
    else:
        sliced = trees.withColumn("slice", F.explode(F.sequence(first, first + SLICES - 1)))
        pairs = chunks.withColumn("slice", F.pmod(F.xxhash64("row_ids"), F.lit(SLICES))).join(sliced, ["block", "slice"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, Anchors] = {}
        for batch in batches:
            for place in range(batch.num_rows):
                row = {name: batch.column(name)[place].as_py() for name in ("block", "row_ids", "row_labels", "row_vectors")}
                if row["block"] not in known:
                    known[row["block"]] = Anchors(batch.slice(place, 1).to_pylist()[0], keep, same_label)
                ids, labels = np.frombuffer(row["row_ids"], np.int64), np.frombuffer(row["row_labels"], np.int64)
                known[row["block"]].search(ids, labels, np.frombuffer(row["row_vectors"]).reshape(len(ids), -1))
        for anchors in known.values():
            yield anchors.result()

    order = Window.partitionBy("anchor_id", "place").orderBy(F.col("score").desc(), "id")
    return pairs.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: float = 30, most: float = 90
) -> DataFrame:
    """Hard negatives for each anchor and each of its best positives.

    ``rows`` have ``id, label, vector``, all vectors of one length; ``anchors`` are some of them.  A score is an inner product.  An
    anchor's positives are its best other rows of the same label, and the negatives of a
    pair are the best rows of another label that score ``least`` to ``most`` percent of the
    positive.  Ties go to the smaller id.  Returns anchor_id, positive_id, rank (from
    1), negative_id, positive_score and negative_score.

    Rows with a null, an empty vector or a component that isn't finite take no part.  Repeated
    rows each count, repeated anchors count once, and empty tables give no rows.
    """
    rows = valid_vectors(rows)
    anchors = staged(valid_vectors(anchors).dropDuplicates(["id"]), "anchors")
    everywhere = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = staged(best_in_windows(rows, anchors.withColumn("windows", everywhere), positives, same_label=True), "positives")
    # Every anchor gets the same number of windows; those without a positive are empty.
    window = F.struct((F.col("score") * least / 100).alias("low"), (F.col("score") * most / 100).alias("high"))
    empty = F.struct(F.lit(float("inf")).alias("low"), F.lit(float("-inf")).alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(
        *[F.coalesce(F.max(F.when(F.col("rank") == rank, window)), empty).alias(f"_{rank}") for rank in range(1, positives + 1)]
    )
    scored = anchors.join(windows.select("id", F.array(*[f"_{rank}" for rank in range(1, positives + 1)]).alias("windows")), "id")
    hard = best_in_windows(rows, scored, negatives, same_label=False)
    pairs = near.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(pairs, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
