"""Quality rules on words and on lines that many documents of a host share.

Boilerplate (menus, notices, licence lines) repeats from page to page.  Each
line is normalised and hashed, the distinct documents that hold it are counted
per host, and lines above the limit are removed.  A document that loses most
of its words that way is depleted and rejected.

Equal texts are one document.  Changed copies are documents of their own, so many of
them make their own text look like boilerplate.  Take them out first, or let
them count once: then documents only count by what they add, which is lines
that few documents hold and that aren't a changed copy of a frequent line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.chunks import staged, text_chunks
from leadscope.llm.words import (
    repeated_window_words,
    split_words,
    window_hashes,
    window_owners,
)
from leadscope.operators.joins import broadcast_if_small

SYMBOLS = "#*$%&|<>"

MEASURES = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("host", pa.string()),
        ("content", pa.int64()),
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("lines", pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int32()), ("windows", pa.list_(pa.int64()))]))),
    ]
)


def line_hash(line: str) -> int:
    """Hash of a line in lower case with single spaces, as a signed 64-bit integer."""
    value = xxhash.xxh64_intdigest(" ".join(line.lower().split()))
    return value - (1 << 64) if value >> 63 else value


def line_windows(lines: list[str], span: int = 3) -> pa.Array:
    """The ``span + 1`` smallest window hashes of each line.

    A changed word is in ``span`` windows at most, so one of them stays.  Lines of
    under ``2 * span`` words, which one change may replace wholly, have none.
    """
    words = split_words(lines)
    first, owner = window_owners(words.starts, span)
    hashes = window_hashes(words.hashes(), range(span))[first] if len(first) else np.zeros(0, np.uint64)
    long = words.counts[owner] >= 2 * span
    hashes, owner = hashes[long], owner[long]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    low = np.arange(len(owner)) - np.searchsorted(owner, owner) <= span
    ends = np.cumsum(np.bincount(owner[low], minlength=len(lines)))
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(hashes[low].view(np.int64)))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        texts = [text or "" for text in chunk.column("text").to_pylist()]
        words = split_words(texts)
        lengths = np.array([len(word) for word in words.distinct], np.int64)[words.codes]
        before = np.concatenate([[0], np.cumsum(lengths)])
        duplicates, lines, sizes, ends = [], [], [], [0]
        for text in texts:
            full = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
            counts = {line: 0 for line in full}
            duplicates.append(len(full) - len(counts))
            for line in full:
                counts[line] += 1
            lines += counts
            sizes += [n * len(line.split()) for line, n in counts.items()]
            ends.append(len(lines))
        held = pa.StructArray.from_arrays(
            [pa.array(map(line_hash, lines), pa.int64()), pa.array(sizes, pa.int32()), line_windows(lines)],
            fields=list(MEASURES.field("lines").type.value_type),
        )
        yield pa.RecordBatch.from_arrays(
            [
                chunk.column("doc_id"),
                chunk.column("host"),
                pa.array(np.array([xxhash.xxh64_intdigest(text) for text in texts], np.uint64).view(np.int64)),
                pa.array(words.counts),
                pa.array(before[words.starts[1:]] - before[words.starts[:-1]]),
                pa.array([sum(map(text.count, SYMBOLS)) for text in texts], pa.int64()),
                pa.array(duplicates, pa.int64()),
                pa.array(repeated_window_words(words)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), held, type=MEASURES.field("lines").type),
            ],
            schema=MEASURES,
        )


def _at(column: str) -> F.Column:
    """Joins a host's ``column`` with rows that :func:`_keyed` made."""
    return F.col("host").eqNullSafe(F.col("_host")) & (F.col(column) == F.col("_key"))


def _keyed(rows: DataFrame, column: str) -> DataFrame:
    """``host`` and ``column`` under names of their own, broadcast if they are few."""
    return broadcast_if_small(rows.select(F.col("host").alias("_host"), F.col(column).alias("_key")).distinct())


def shared_lines(measured: DataFrame, most_docs: int, copies_once: bool = False) -> DataFrame:
    """``host, line`` of the lines that over ``most_docs`` distinct texts hold.

    A line on few rows is on few texts, so rows are counted first, by one hash,
    and texts only for the lines that are left.
    """
    lines = measured.select("host", "content", F.explode("lines.line").alias("line"))
    key = F.xxhash64("host", "line").alias("key")
    often = lines.groupBy(key).count().where(F.col("count") > most_docs).select("key")
    held = lines.withColumn("key", key).join(broadcast_if_small(staged(often, "frequent-lines")), "key", "left_semi")
    frequent = held.groupBy("host", "line").agg(F.countDistinct("content").alias("docs")).where(F.col("docs") > most_docs)
    frequent = staged(frequent.select("host", "line"), "frequent-lines")
    return _with_own_text(measured, frequent, most_docs) if copies_once else frequent


def _with_own_text(measured: DataFrame, frequent: DataFrame, most_docs: int) -> DataFrame:
    """The frequent lines that over ``most_docs`` documents with different text of their own hold.

    Only documents with a frequent line are looked at.  A line without windows is
    compared as a whole.
    """
    parts = F.when(F.size("at.windows") > 0, F.col("at.windows")).otherwise(F.array("at.line"))
    lines = measured.select("host", "content", F.explode("lines").alias("at")).select("host", "content", "at.line", parts.alias("windows"))
    held = staged(lines.join(_keyed(frequent, "line"), _at("line"), "left_semi"), "held-lines")
    known = _keyed(held.select("host", F.explode("windows").alias("window")), "window")
    own = (
        lines.join(_keyed(held, "content"), _at("content"), "left_semi")
        .join(_keyed(frequent, "line"), _at("line"), "left_anti")
        .select("host", "content", "line", F.explode("windows").alias("window"))
        .join(known, _at("window"), "left")
        .groupBy("host", "content", "line")
        .agg(F.min("window").alias("window"), F.count("_key").alias("copied"))
        .where("copied = 0")
        .groupBy(F.col("host").alias("_host"), F.col("content").alias("_key"))
        .agg(F.min("window").alias("own"))
    )
    return (
        held.select("host", "line", "content")
        .join(own, _at("content"))
        .groupBy("host", "line")
        .agg(F.countDistinct("own").alias("docs"))
        .where(F.col("docs") > most_docs)
        .select("host", "line")
    )


def apply_line_rules(
    docs: DataFrame,
    most_docs: int = 20,
    least_left: float = 0.2,
    copies_once: bool = False,
) -> DataFrame:
    """Measure ``doc_id, host, text`` and judge each document by its words and shared lines.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    ``base_failed`` (under 50 words, or over half of the words in repeated
    3-word windows), ``removed_words`` and ``removed_lines`` (hashes of the lines
    that more than ``most_docs`` distinct documents of the host share), and ``kept``:
    false if base_failed, or if less than ``least_left`` of the words remain.
    With ``copies_once`` changed copies of a document count as one.

    Null and empty texts have no words and fail.  A null host is a host of its
    own.  Rows that repeat a doc_id are judged once each; lines are looked up
    by doc_id and so are the same for all of them.  An empty table gives no rows.
    """
    measured = staged(
        docs.select(F.col("doc_id").cast("long"), F.col("host").cast("string"), F.col("text").cast("string")).mapInArrow(
            _measure,
            "doc_id long, host string, content long, n_words long, word_chars long, n_symbols long,"
            " n_dup_lines long, n_repeat_words long, lines array<struct<line: long, words: int, windows: array<long>>>",
        ),
        "line-rules",
    )
    shared = _keyed(staged(shared_lines(measured, most_docs, copies_once), "shared-lines"), "line")
    held = measured.select("doc_id", "host", "content", F.explode("lines").alias("at"))
    removed = (
        held.join(shared, _at("at.line"))
        .groupBy(F.col("doc_id").alias("_doc"), F.col("content").alias("_content"))
        .agg(
            F.sum("at.words").alias("_words"),
            F.collect_set("at.line").alias("removed_lines"),
            F.count_distinct("at.line").alias("_lines"),
            F.count(F.lit(1)).alias("_rows"),
        )
        # Repeated rows add their words up once each.
        .withColumn("removed_words", (F.col("_words") * F.col("_lines") / F.col("_rows")).cast("long"))
    )
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    return (
        measured.drop("lines", "host")
        .join(removed, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("content") == F.col("_content")), "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= F.col("n_words") * least_left))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
            F.coalesce("removed_words", F.lit(0)).alias("removed_words"), "removed_lines",
        )
    )


def without_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """Take the ``removed_lines`` of each doc_id out of ``docs.text``; everything else stays as it is.

    Null texts stay null, and rows that repeat a doc_id lose the lines of all of them.
    """
    schema = docs.schema
    at = [field.name for field in schema].index("text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            texts = [
                text if not lines or text is None
                else "\n".join(line for line in text.split("\n") if line_hash(line) not in lines)
                for text, lines in zip(
                    chunk.column("text").to_pylist(), map(lambda x: set(x or ()), chunk.column("_removed").to_pylist())
                )
            ]
            columns = chunk.columns[:-1]
            columns[at] = pa.array(texts, chunk.column("text").type)
            yield pa.RecordBatch.from_arrays(columns, names=chunk.schema.names[:-1])

    gone = removed.where(F.size("removed_lines") > 0).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.array_distinct(F.flatten(F.collect_list("removed_lines"))).alias("_removed")
    )
    gone = broadcast_if_small(staged(gone, "removed-lines"))
    return docs.join(gone, docs["doc_id"] == gone["_doc"], "left").drop("_doc").mapInArrow(cut, schema)


def line_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all ``documents``, taking their source as the host."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return apply_line_rules(docs.select("doc_id", "text", F.col("source").alias("host")))
