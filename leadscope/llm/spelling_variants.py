"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

Words are walked through a trie kept as a distributed table of edges.  A row of
the frontier is a word at some position that has reached a node; its only edit is
made where the word leaves its own path, and each further level joins the
frontier with the edges of its nodes.  A word that ends where another one
ends has found a neighbour.

Two things keep the frontier small.  Near words agree in their first or in their
last half, so every word is entered forwards and backwards and edited in
its second half only, where few edges are left.  And below an edge that a single
word takes, what is left of both words is compared at once.

Nodes, rests and words are known by 64-bit hashes, so that mostly numbers are
shuffled and sorted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadscope.llm.chunks import staged, text_chunks
from leadscope.operators.joins import BROADCAST_MAX_ROWS

RUN = re.compile("[A-Za-zÀ-ÿ]+")

# Longer words hardly branch, so they are compared by what is left when a letter is taken out.
LONGEST_IN_TRIE = 64

# Edges that more states than this ask for are broadcast, for at most CROWDED_KEYS keys.
CROWD = 100_000
CROWDED_KEYS = 1000


def lower_ascii(text: str) -> str:
    """Lower-case A to Z only."""
    return text.encode("utf-8", "replace").lower().decode()


def _as_batch(counts: dict[str, int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def _counted(batches: Iterator[pa.RecordBatch], most_words: int = 500_000) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()
    for chunk in text_chunks(batches):
        for text in chunk.column("text").to_pylist():
            counts.update(RUN.findall(lower_ascii(text or "")))
        if len(counts) > most_words:
            yield _as_batch(counts)
            counts.clear()
    yield _as_batch(counts)


def word_counts(docs: DataFrame, least_letters: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n`` of the runs of Latin letters in ``text``, with A to Z in lower case.

    Null texts have no words.  Tasks add up their own words before anything is shuffled.
    """
    counted = docs.select(F.col("text").cast("string")).mapInArrow(_counted, "word string, n long")
    return (
        counted.where(F.char_length("word") >= least_letters)
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= least_count)
    )


def _hash(text: str, start: Column | int, letters: Column | int | None = None) -> Column:
    """Hash of ``letters`` characters from ``start`` (from 1), or of all that follow."""
    start = start if isinstance(start, Column) else F.lit(start)
    return F.xxhash64(F.substring(text, start, F.char_length(text) if letters is None else letters))


def _letter(text: str, place: Column) -> Column:
    return F.ascii(F.substring(text, place, F.lit(1)))


def _paths(words: DataFrame) -> DataFrame:
    """Every word in both directions, at each node in its second half.

    ``text`` has a mark of the direction in front and an end mark behind, ``at``
    counts the characters up to the node, and ``rest`` is what follows the next one.
    """
    both = F.array(F.concat(F.lit(">"), "word", F.lit("$")), F.concat(F.lit("<"), F.reverse("word"), F.lit("$")))
    texts = words.select("key", "n", F.explode(both).alias("text"), F.char_length("word").alias("letters"))
    places = F.sequence((F.col("letters") / 2).cast("int") + 1, F.col("letters") + 1)
    at = F.col("at")
    return texts.select("key", "n", "text", F.explode(places).alias("at")).select(
        "*", _hash("text", 1, at).alias("node"), _letter("text", at + 1).alias("letter"), _hash("text", at + 2).alias("rest")
    )


def _edges(paths: DataFrame) -> DataFrame:
    """The edges of all nodes that two or more words reach.

    Where ``words`` is 1, ``found`` and ``found_n`` are that word's key and count,
    ``rest`` is what follows the edge's letter and ``whole`` includes it.  ``states``
    and ``branches`` count the words and the edges at the node.
    """
    edges = paths.groupBy("node", "letter").agg(
        F.max(_hash("text", 1, F.col("at") + 1)).alias("child"),
        F.max("rest").alias("rest"),
        F.max(_hash("text", F.col("at") + 1)).alias("whole"),
        F.max("key").alias("found"),
        F.max("n").alias("found_n"),
        F.count(F.lit(1)).alias("words"),
    )
    # A node has no more edges than there are letters.
    node = Window.partitionBy("node")
    counted = edges.withColumn("states", F.sum("words").over(node)).withColumn("branches", F.count(F.lit(1)).over(node))
    return counted.where("states > 1")


def _entered(states: DataFrame, edges: DataFrame, on: list[str], crowds: DataFrame) -> DataFrame:
    """Join ``states`` with ``edges``; those of the most crowded keys in ``crowds`` aren't shuffled."""
    crowded = crowds.where(F.col("states") > CROWD).orderBy(F.col("states").desc()).limit(CROWDED_KEYS).select(*on)
    crowded = staged(crowded, "crowded-nodes")
    if crowded.isEmpty():
        return states.join(edges, on)
    few = F.broadcast(edges.join(F.broadcast(crowded), on, "left_semi"))
    others = states.join(F.broadcast(crowded), on, "left_anti")
    return others.join(edges, on).unionByName(states.join(few, on))


def _trie_pairs(words: DataFrame) -> DataFrame:
    """Pairs of near words; most are found in both directions."""
    paths = _paths(words).where(F.col("letter") != ord("$"))
    edges = staged(_edges(_paths(words)), "trie-edges")
    forks = edges.where("branches > 1")
    siblings = forks.select(
        "node", "child", "found", "found_n", "words", "whole", F.col("letter").alias("other"), F.col("rest").alias("other_rest")
    )
    crowds = forks.select("node", "states").distinct()
    alone, more = F.col("words") == 1, F.col("words") > 1
    # A replaced letter is looked for from one of the two words, a missing one from the longer word.
    replaced = (F.col("letter") < F.col("other")) & (more | (F.col("rest") == F.col("other_rest")))
    deleted = (F.col("letter") != F.col("other")) & F.when(alone, F.col("rest") == F.col("whole")).otherwise(
        _letter("text", F.col("at") + 2) == F.col("other")
    )
    edited = (
        _entered(paths, siblings, ["node"], crowds)
        .where(replaced | deleted)
        .withColumn("at", F.explode(F.array_compact(F.array(F.when(replaced, F.col("at") + 1), F.when(deleted, F.col("at") + 2)))))
    )
    end = [F.when(more, F.col("child")).alias("node"), F.when(alone, F.col("found")).alias("found"), "found_n"]
    states = staged(edited.select("key", "n", "text", "at", *end), "trie-frontier")
    pairs = states.where("found is not null")
    while True:
        states = states.where("node is not null").select("key", "n", "text", "at", "node", _letter("text", F.col("at") + 1).alias("letter"))
        on = ["node", "letter"]
        if states.isEmpty():
            break
        if states.count() <= BROADCAST_MAX_ROWS:
            entered = edges.join(F.broadcast(states), on)
        else:
            entered = _entered(states, edges, on, states.groupBy(*on).agg(F.count(F.lit(1)).alias("states")))
        same = more | (_hash("text", F.col("at") + 2) == F.col("rest"))
        states = staged(entered.where(same).select("key", "n", "text", (F.col("at") + 1).alias("at"), *end), "trie-frontier")
        pairs = pairs.unionByName(states.where("found is not null"))
    return pairs.select("key", "n", "found", "found_n")


def _shortened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of each word (``place`` -1) and of what is left of it without the letter at each place."""
    base = np.uint64(0x9E3779B97F4A7C15)
    inverse = np.uint64(pow(int(base), -1, 1 << 64))
    for batch in batches:
        for key, n, word in zip(batch["key"], batch["n"], batch["word"]):
            codes = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)
            terms = codes * np.cumprod(np.full(len(codes), base))
            before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
            left = before[:-1] + (before[-1] - before[1:]) * inverse
            hashes = np.concatenate([before[-1:], left]).view(np.int64)
            yield pd.DataFrame({"key": key, "n": n, "letters": len(codes), "place": np.arange(-1, len(codes)), "left_over": hashes})


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs of near words among very long ones, which would take many levels of the trie."""
    schema = "key long, n long, letters long, place long, left_over long"
    rows = staged(words.select("key", "n", "word").mapInPandas(_shortened, schema), "long-words")
    cut = rows.where("place >= 0")
    other = rows.withColumnsRenamed({"key": "found", "n": "found_n"})
    replaced = cut.join(other, ["letters", "place", "left_over"]).where("key < found")
    whole = other.where("place = -1").withColumn("letters", F.col("letters") + 1).drop("place")
    deleted = cut.join(whole, ["letters", "left_over"])
    return replaced.select("key", "n", "found", "found_n").unionByName(deleted.select("key", "n", "found", "found_n"))


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one letter apart, in both orders, as ``key, found, found_n``.

    ``words`` has distinct words of letters with their hash ``key`` and count ``n``.
    """
    letters = F.char_length("word")
    pairs = _trie_pairs(words.where(letters <= LONGEST_IN_TRIE))
    long = words.where(letters >= LONGEST_IN_TRIE)
    if not long.isEmpty():
        pairs = pairs.unionByName(_long_pairs(long))
    ends = F.array(
        F.struct("key", "found", "found_n"),
        F.struct(F.col("found").alias("key"), F.col("key").alias("found"), F.col("n").alias("found_n")),
    )
    return pairs.select(F.inline(ends)).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for all ``word, form`` links, each followed to its end.  Every step doubles the way covered."""
    links = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "forms")
        links = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return links


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual form of each rare variant in ``word, n``.

    ``form`` is the near word with the largest n (on ties the first in code-point
    order), if that is at least ``ratio`` times the word's own n; ``form_n`` is
    its n and ``n_near`` counts near words.  ``root`` follows forms to the last one
    and is the word itself if it has none.  Null words are left out, repeated ones
    are added up, and an empty table gives no rows.
    """
    counted = words.where("word is not null").groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    counted = staged(counted.withColumn("key", F.xxhash64("word")), "words")
    near = staged(near_words(counted), "near-words")
    most = near.groupBy("key").agg(F.count(F.lit(1)).alias("n_near"), F.max("found_n").alias("most"))
    usual = F.col("most") >= F.col("n") * ratio
    judged = counted.join(most, "key", "left").select("*", F.when(usual, F.col("most")).alias("form_n"))
    best = judged.where("form_n is not null").select("key", "word", F.col("form_n").alias("found_n"))
    forms = (
        near.join(best, ["key", "found_n"])
        .join(counted.select(F.col("key").alias("found"), F.col("word").alias("form")), "found")
        .groupBy("word")
        .agg(F.min("form").alias("form"))
    )
    forms = staged(forms, "forms")
    return (
        judged.join(forms.join(_roots(forms), "word"), "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
