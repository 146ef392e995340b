"""Tell a text's language with one Bloom filter that answers for all languages at once.

The filter is bit-sliced: each position holds one bit per language, in as many
words as the languages need, and an n-gram is in a language if that language's bit is set at all of the
n-gram's positions.  Combining the positions with AND therefore returns every
language that has the n-gram.  A text's n-grams are counted per language, the
hits that the filter's fill explains by chance are taken off, and the language
with most hits is decided on.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.chunks import staged, text_chunks
from leadscope.llm.words import mixed, totals, window_hashes

UNDETERMINED = "und"
# Languages per word of a mask; a word's sign bit stays free.
WORD_BITS = 63


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each character of Unicode is a letter."""
    return np.array([chr(code).isalpha() for code in range(sys.maxunicode + 1)], bool)


def letter_ngrams(texts: list[str], lengths: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the texts, the number of each one's text, and the texts' letter counts.

    Letters are taken in lower case; all else counts as one kind of gap, which an
    n-gram may start or end with.
    """
    low = [f" {text.lower()} " for text in texts]
    sizes = np.array([len(text) for text in low], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    joined = "".join(low)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 32).astype(np.uint64)
    hashes, owners = [], []
    for n in lengths:
        keys = window_hashes(codes, range(n))
        inner = np.ones(len(keys), bool)
        for at in range(1, n - 1):
            inner &= letter[at : at + len(keys)]
        inner &= owner[: len(keys)] == owner[n - 1 :]
        hashes.append(keys[inner])
        owners.append(owner[: len(keys)][inner])
    return np.concatenate(hashes), np.concatenate(owners), totals(letter, owner, len(texts)).astype(np.int64)


@dataclass
class LanguageFilter:
    """``table`` has a row per position, a power of two of them, with the words of its language mask."""

    languages: list[str]
    table: np.ndarray
    probes: int

    @staticmethod
    def positions(hashes: np.ndarray, probes: int, size: int) -> list[np.ndarray]:
        """The positions of each n-gram."""
        return [
            (mixed(hashes + np.uint64(n)) & np.uint64(size - 1)).astype(np.int64) for n in range(1, probes + 1)
        ]

    def masks(self, hashes: np.ndarray) -> np.ndarray:
        """All languages of each n-gram, as a row of bit masks."""
        found = np.full((len(hashes), self.table.shape[1]), -1, np.int64)
        for at in self.positions(hashes, self.probes, len(self.table)):
            found &= self.table[at]
        return found

    def hits(self, hashes: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """Expected true hits per text and language."""
        masks = self.masks(hashes)
        ngrams = np.bincount(owner, minlength=texts)
        columns = []
        for n in range(len(self.languages)):
            word, bit = n // WORD_BITS, np.int64(1) << np.int64(n % WORD_BITS)
            by_chance = np.mean((self.table[:, word] & bit) != 0) ** self.probes
            found = totals((masks[:, word] & bit) != 0, owner, texts)
            columns.append(np.maximum(0, (found - by_chance * ngrams) / max(1e-9, 1 - by_chance)))
        return np.column_stack(columns)


def learn_filter(
    docs: DataFrame,
    lengths: tuple[int, ...] = (3, 4),
    most_learned: int = 20_000,
    least_count: int = 5,
    least_share: float = 0.5,
    size: int = 1 << 20,
    probes: int = 3,
) -> LanguageFilter:
    """Fill the filter from ``doc_id, text, lang``.

    At most about ``most_learned`` documents of each language, chosen by a hash of
    their ids, are learned from, so a rare language is learned from all it has.  A language has an n-gram if it occurs ``least_count`` times
    there and at least ``least_share`` times as often, per n-gram of text, as in
    the language where it is most common.
    """
    spark = docs.sparkSession
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    shares = known.groupBy("lang").agg((most_learned / F.count(F.lit(1))).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    chosen = known.join(F.broadcast(shares), "lang").where(place < F.col("share")).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            langs = np.array(chunk.column("lang").to_pylist(), object)
            hashes, owner, _ = letter_ngrams(chunk.column("text").to_pylist(), lengths)
            for lang in sorted(set(langs)):
                keys, times = np.unique(hashes[(langs == lang)[owner]], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(times)],
                    names=["lang", "ngram", "times"],
                )

    counts = staged(
        chosen.mapInArrow(count, "lang string, ngram long, times long").groupBy("lang", "ngram").agg(F.sum("times").alias("times")),
        "language-ngrams",
    )
    sums = {row["lang"]: row["n"] for row in counts.groupBy("lang").agg(F.sum("times").alias("n")).collect()}
    languages = sorted(sums)
    words = max(1, -(-len(languages) // WORD_BITS))
    if not languages:
        return LanguageFilter([], np.zeros((size, words), np.int64), probes)
    numbered = spark.createDataFrame(
        [(lang, float(sums[lang]), n // WORD_BITS, 1 << (n % WORD_BITS)) for n, lang in enumerate(languages)],
        "lang string, ngrams double, word int, bit long",
    )
    rate = counts.where(F.col("times") >= least_count).join(F.broadcast(numbered), "lang")
    rate = rate.withColumn("rate", F.col("times") / F.col("ngrams"))
    mask = "aggregate(filter(langs, x -> x.word = {} and x.rate >= top * {}), 0L, (a, x) -> a | x.bit)"
    members = (
        rate.groupBy("ngram")
        .agg(F.max("rate").alias("top"), F.collect_list(F.struct("rate", "word", "bit")).alias("langs"))
        .select("ngram", *[F.expr(mask.format(n, least_share)).alias(f"mask{n}") for n in range(words)])
    )
    masks = [f"mask{n}" for n in range(words)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = batch.column("ngram").to_numpy().view(np.uint64)
            for at in LanguageFilter.positions(hashes, probes, size):
                yield pa.RecordBatch.from_arrays([pa.array(at), *map(batch.column, masks)], names=["at", *masks])

    # One row per position at most, whatever the corpus holds.
    placed = members.mapInArrow(place, ", ".join(["at long", *(f"{mask} long" for mask in masks)]))
    filled = placed.groupBy("at").agg(*[F.bit_or(mask).alias(mask) for mask in masks]).toPandas()
    table = np.zeros((size, words), np.int64)
    table[filled["at"].to_numpy()] = filled[masks].to_numpy()
    return LanguageFilter(languages, table, probes)


def identify_languages(docs: DataFrame, learned: LanguageFilter, lengths: tuple[int, ...] = (3, 4)) -> DataFrame:
    """``doc_id, lang_pred, score`` for every ``doc_id, text``.

    ``score`` is the winner's part of the hits of the two best languages, from
    0.5 for a draw to 1; the first language in alphabetical order wins a draw.
    Texts that are null or without a letter are ``und`` with score 0, and so is
    every text if no language was learned.  Repeated rows are answered once each.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(learned)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for chunk in text_chunks(batches):
            texts = [text or "" for text in chunk.column("text").to_pylist()]
            hashes, owner, letters = letter_ngrams(texts, lengths)
            langs, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if known.languages:
                hits = known.hits(hashes, owner, len(texts))
                ranked = -np.sort(-hits, axis=1)
                second = ranked[:, 1] if hits.shape[1] > 1 else 0.0
                some = letters > 0
                langs[some] = np.array(known.languages, object)[hits.argmax(axis=1)][some]
                share = np.where(ranked[:, 0] > 0, ranked[:, 0] / np.maximum(ranked[:, 0] + second, 1e-9), 0.5)
                scores[some] = share[some]
            yield pa.RecordBatch.from_arrays(
                [chunk.column("doc_id"), pa.array(langs.tolist(), pa.string()), pa.array(scores)],
                names=["doc_id", "lang_pred", "score"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(identify, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all ``documents``, learned from three quarters of them.

    ``held_out`` marks the quarter, by a checksum of the id, that nothing was
    learned from.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify_languages(docs, learn_filter(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
