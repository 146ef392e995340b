"""Many languages, very short benchmark items and bounded samples.  All texts are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from leadscope.llm import pairwise_quality
from leadscope.llm.language_filters import WORD_BITS, identify_languages, learn_filter
from leadscope.llm.spaced_seeds import find_leaks


def invented(language: int, seed: int, count: int = 150) -> str:
    """Text of an invented language, whose words have letters of its own."""
    letters = [chr(0x4E00 + language * 8 + n) for n in range(8)]
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=5)) for _ in range(count))


def test_there_can_be_more_languages_than_bits_in_a_word(spark):
    count = WORD_BITS * 2 + 3
    rows = [(n * 10 + k, invented(n, n * 10 + k), f"l{n:03d}") for n in range(count) for k in range(3)]
    learned = learn_filter(spark.createDataFrame(rows, "doc_id long, text string, lang string"), least_count=1)
    assert learned.table.shape[1] == 3
    asked = spark.createDataFrame([(n, invented(n, 9000 + n)) for n in range(count)], "doc_id long, text string")
    found = {row["doc_id"]: row["lang_pred"] for row in identify_languages(asked, learned).collect()}
    assert found == {n: f"l{n:03d}" for n in range(count)}


def test_items_shorter_than_any_mask_are_found_whole(spark):
    rows = [(1, "He asked: Which moon is largest? Nobody knew."), (2, "which moon is large"), (3, "- ? which"), (4, "Ganymede")]
    items = [(1, "Which moon is largest?"), (2, "ganymede!"), (3, "? ?"), (4, "is largest nobody"), (5, "")]
    found = find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(row["doc_id"], row["item_id"], row["words"]) for row in found.collect()} == {(1, 1, 4), (4, 2, 1), (1, 4, 3)}


def test_only_a_bounded_sample_of_labelled_rows_is_fitted(spark, monkeypatch):
    rows = [(n, "plain words of a text " * 20 if n % 2 else "LOUD!!! " * 60) for n in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    labels = spark.range(2000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("quality"))
    fit, sizes = pairwise_quality.fit_ranking, []

    def noted(features, quality):
        sizes.append(len(features))
        return fit(features, quality)

    monkeypatch.setattr(pairwise_quality, "fit_ranking", noted)
    ranked = pairwise_quality.rank_quality(docs, labels, most_labelled=200)
    assert ranked.where(F.col("accepted") == (F.col("doc_id") % 2 == 1)).count() == 2000
    assert 140 < sizes[0] < 260
