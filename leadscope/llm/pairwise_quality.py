"""Rank documents by quality, learned from pairs of a better and a worse one.

The Bradley-Terry model gives each document a worth; the better one of a pair
wins with a probability that depends on the difference of the two.  The worth
is a weighted sum of text features, so the weights come from a logistic loss on
feature differences.  A quantile of the scores then parts accepted from
rejected documents.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.chunks import staged, text_chunks
from leadscope.llm.words import repeated_window_words, split_words, totals

# The score at which a document is accepted.
ACCEPT = 0.3

KINDS = ("upper", "lower", "digit", "space", "mark", "symbol")


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """The kind of every character of Unicode's first plane, as its place in KINDS."""
    by_category = {"Lu": 0, "Lt": 0, "Nd": 2, "Zs": 3, "Cc": 3}
    by_first = {"L": 1, "P": 4, "M": 1}
    categories = (unicodedata.category(chr(code)) for code in range(1 << 16))
    return np.array([by_category.get(c, by_first.get(c[0], 5)) for c in categories], np.uint8)


def text_features(texts: list[str]) -> np.ndarray:
    """A row of features per text, none of which depends on its language's words."""
    sizes = np.array([len(text) for text in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _kinds()[np.minimum(codes, (1 << 16) - 1)]
    per_kind = [totals(kinds == n, owner, len(texts)) for n in range(len(KINDS))]
    upper, lower, digit, space, mark, symbol = per_kind
    unusual = [np.array([text.count(c) for text in texts]) for c in "!|.,"]

    words = split_words(texts)
    count = np.maximum(words.counts, 1)
    pairs, times = np.unique(
        np.repeat(np.arange(len(texts)), words.counts) * max(1, len(words.distinct)) + words.codes, return_counts=True
    )
    word_owner = pairs // max(1, len(words.distinct))
    distinct = np.bincount(word_owner, minlength=len(texts))
    most = np.zeros(len(texts))
    np.maximum.at(most, word_owner, times)
    lines = np.array([text.count("\n") + 1 for text in texts])
    chars, letters = np.maximum(sizes, 1), np.maximum(upper + lower, 1)
    shares = [
        upper / letters,
        digit / chars,
        space / chars,
        mark / chars,
        symbol / chars,
        *(n / count for n in unusual),
        most / count,
        repeated_window_words(words) / count,
    ]
    return np.column_stack(
        [
            np.log1p(sizes),
            np.log1p(words.counts),
            (upper + lower) / count,
            np.log(count / lines),
            np.log1p(distinct) / np.log1p(count),
            *shares,
            *(np.sqrt(share) for share in shares),
        ]
    )


@dataclass
class Ranking:
    """Weights for standardised features, and the latent score at the accepted quantile."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float = 0.0

    def latent(self, features: np.ndarray) -> np.ndarray:
        standard = np.clip((features - self.mean) / self.scale, -8, 8)
        return standard @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 that are ACCEPT exactly at the cut."""
        shift = np.log(ACCEPT / (1 - ACCEPT))
        return 1 / (1 + np.exp(-np.clip(self.latent(features) - self.cut + shift, -30, 30)))


def fit_ranking(features: np.ndarray, quality: np.ndarray, pairs: int = 60_000, ridge: float = 1.0) -> Ranking:
    """Fit the weights by Newton steps on the logistic loss of seeded preference pairs.

    The cut is the quantile of the latent scores that makes the fewest errors on
    the labelled documents.  Without both labels there are no pairs: every
    document then scores alike and is accepted.
    """
    scale = features.std(axis=0) if len(features) else np.ones(1)
    model = Ranking(
        features.mean(axis=0) if len(features) else np.zeros(1), np.where(scale > 1e-9, scale, 1.0), np.zeros(features.shape[1])
    )
    good, bad = np.flatnonzero(quality == 1), np.flatnonzero(quality == 0)
    if not len(good) or not len(bad):
        return model
    draw = np.random.default_rng(11)
    standard = np.clip((features - model.mean) / model.scale, -8, 8)
    gap = standard[draw.choice(good, pairs)] - standard[draw.choice(bad, pairs)]
    for _ in range(25):
        wins = 1 / (1 + np.exp(-np.clip(gap @ model.weights, -30, 30)))
        slope = gap.T @ (1 - wins) - ridge * model.weights
        curve = (gap * (wins * (1 - wins))[:, None]).T @ gap + ridge * np.eye(gap.shape[1])
        step = np.linalg.solve(curve, slope)
        model.weights = model.weights + step
        if np.abs(step).max() < 1e-6:
            break
    latent = model.latent(features)
    order = np.argsort(latent)
    # Errors if the n lowest are rejected: good ones below the cut and bad ones above.
    errors = np.concatenate([[0], np.cumsum(quality[order] == 1)]) + np.concatenate(
        [[len(bad)], len(bad) - np.cumsum(quality[order] == 0)]
    )
    lowest = int(errors.argmin())
    edges = np.concatenate([[latent[order[0]] - 1], latent[order], [latent[order[-1]] + 1]])
    model.cut = float((edges[lowest] + edges[lowest + 1]) / 2)
    return model


def _place(column: str) -> F.Column:
    """A place from 0 to below 1 that only depends on the column's value."""
    return F.pmod(F.xxhash64(column), F.lit(1 << 40)) / float(1 << 40)


def rank_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = 20_000) -> DataFrame:
    """Score every ``doc_id, text`` after learning from ``labels`` (``doc_id, quality``).

    Returns ``doc_id``, ``score`` (0 to 1, higher is better) and ``accepted``
    (score at or above ACCEPT).  The model is fitted on about ``most_labelled``
    labelled documents at most, chosen by a hash of their ids before any of them leaves its
    task; every document is scored.

    Null texts score as empty ones.  Labels other than 0 and 1, nulls and
    labels of unknown documents are ignored; repeated rows are scored once each.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            features = text_features([text or "" for text in chunk.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(list(features.astype(np.float32)), pa.list_(pa.float32()))],
                names=["doc_id", "features"],
            )

    measured = staged(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            measure, "doc_id long, features array<float>"
        ),
        "quality-features",
    )
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where("quality in (0, 1)")
    share = most_labelled / max(1, measured.select("doc_id").join(known, "doc_id").count())
    sample = measured.join(known.where(_place("doc_id") < share), "doc_id").toPandas()
    # Rows arrive in any order, and the pairs are drawn by position.
    sample = sample.sort_values(["doc_id", "quality"], ignore_index=True)
    width = text_features([""]).shape[1]
    features = np.array(sample["features"].tolist(), float).reshape(-1, width)
    model = fit_ranking(features, sample["quality"].to_numpy())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().reshape(-1, width).astype(float)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(values))], names=["doc_id", "score"]
            )

    return measured.mapInArrow(score, "doc_id long, score double").withColumn("accepted", F.col("score") >= ACCEPT)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all ``documents``, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth, by a checksum of the id, that no label was
    learned from.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    ranked = rank_quality(spark.read.parquet(f"{folder}/documents.parquet"), labels)
    return ranked.select(
        "doc_id", held_out.alias("held_out"), "score", F.col("accepted").cast("int").alias("predicted")
    )
