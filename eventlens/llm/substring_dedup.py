"""Remove passages that an earlier document also holds, by sorting hashed windows of words.

The suffixes of all documents, cut off at the length of a passage and hashed, are sorted and dealt out so that
each task gets a range of about equal size, whatever the passages.  Reading its range in order, a task meets
equal suffixes as runs: the first document of a run keeps the passage, and the others repeat it.  A passage so
common that its run outgrows a task is settled between the ranges.  Longer repeats are the unions of such windows.

Most suffixes are unique, and they leave beforehand.  Every window of a passage's length marks one of its
short word runs, by a rule that looks at nothing but the window, so equal windows mark equal runs; a
window whose marked run no second document has marked cannot be repeated.  Later copies of a whole text leave
before that: each of their windows is repeated, and an earlier document holds them all.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.batches import bound_batches
from eventlens.llm.words import WordNumbers, runs
from eventlens.session import work_path

WINDOW = 13
MARK = 4
#: Stands for every window of a document among the places of repeated ones.
ALL = -1


def marks(numbers: np.ndarray, window: int) -> np.ndarray:
    """The number of the word run that each window marks: the smallest of its runs of 4 words."""
    short = runs(numbers, MARK)
    if len(numbers) < window:
        return short[:0]
    return np.lib.stride_tricks.sliding_window_view(short, window - MARK + 1).min(axis=1)


def _marks_of(window: int):
    @F.arrow_udf("array<long>")
    def marked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        number = WordNumbers()
        for batch in batches:
            found = [np.unique(marks(number((text.as_py() or "").encode().split()), window)) for text in batch]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))
    return marked


def _suffixes(window: int):
    """Rows ``head, tail, doc_id, pos`` of the suffixes that may be repeated; equal windows have equal head and tail."""
    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = WordNumbers()
        for batch in batches:
            rows, places, heads, tails = [], [], [], []
            for row, (text, shared) in enumerate(zip(batch["text"], batch["marks"])):
                numbers = number(text.as_py().encode().split())
                known = np.asarray(shared.values).view(np.uint64)
                at = np.flatnonzero(np.isin(marks(numbers, window), known))
                rows.append(np.full(len(at), row))
                places.append(at)
                heads.append(runs(numbers, MARK)[at])
                tails.append(runs(numbers[MARK:], window - MARK)[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array((np.concatenate(heads) >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                 pa.array(np.concatenate(tails).view(np.int64)),
                 batch["doc_id"].take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(places).astype(np.int32))],
                names=["head", "tail", "doc_id", "pos"])
    return suffixes


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read a range of sorted suffixes; give those that repeat an earlier document's.

    ``sure`` is false for suffixes that would be the first of their node, were it not for the range before:
    those of the first node's first document.  The last node's first document is told, with ``pos`` -1, for
    the range after.
    """
    node = first = None
    opening = True
    for batch in batches:
        if not batch.num_rows:
            continue
        heads, tails, docs = (batch[c].to_numpy() for c in ("head", "tail", "doc_id"))
        starts = np.append(True, (heads[1:] != heads[:-1]) | (tails[1:] != tails[:-1]))
        run = np.maximum.accumulate(np.where(starts, np.arange(len(docs)), 0))
        firsts = docs[run]
        if node == (heads[0], tails[0]):
            firsts[run == 0] = first
        else:
            opening = node is None
        unsure = (docs == firsts) & (run == 0) & opening
        yield pa.RecordBatch.from_arrays(
            [*(batch[c].filter(pa.array((docs > firsts) | unsure)) for c in ("head", "tail", "doc_id", "pos")),
             pa.array(~unsure[(docs > firsts) | unsure])], names=["head", "tail", "doc_id", "pos", "sure"])
        node, first = (heads[-1], tails[-1]), firsts[-1]
        opening = opening and run[-1] == 0
    if node is not None:
        yield pa.RecordBatch.from_arrays(
            [pa.array([node[0]], pa.int32()), pa.array([node[1]], pa.int64()), pa.array([first], pa.int64()),
             pa.array([-1], pa.int32()), pa.array([False])], names=["head", "tail", "doc_id", "pos", "sure"])


def _without_passages(window: int):
    @F.arrow_udf("struct<text:string,n_words:long,n_removed:long>")
    def without(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, firsts, lasts in batches:
            kept, totals, removed = [], [], []
            for text, first, last in zip(texts, firsts, lasts):
                words = (text.as_py() or "").encode().split()
                change = np.zeros(len(words) + window, dtype=np.int64)
                if first.is_valid and len(words) >= window:
                    starts, ends = np.asarray(first.values), np.asarray(last.values) + window
                    if starts[0] == ALL:
                        starts, ends = np.array([0]), np.array([len(words)])
                    fits = starts + window <= len(words)
                    change[starts[fits]] += 1
                    np.subtract.at(change, np.minimum(ends[fits], len(words)), 1)
                stays = np.cumsum(change)[:len(words)] == 0
                kept.append(b" ".join(itertools.compress(words, stays)).decode())
                totals.append(len(words))
                removed.append(len(words) - int(stays.sum()))
            yield pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(totals, pa.int64()),
                                              pa.array(removed, pa.int64())], names=["text", "n_words", "n_removed"])
    return without


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, pos`` of every window of words that also starts in a document with a smaller id.

    A document whose whole text an earlier one has gets a single row instead, with ``pos`` -1.
    """
    path = work_path(docs.sparkSession, "passages")
    texts = docs.filter("doc_id is not null and text is not null").select("doc_id", "text")
    texts.select("doc_id", F.sha2("text", 256).alias("digest"), _marks_of(window)("text").alias("marks")).write.parquet(f"{path}/marks")
    sketches = docs.sparkSession.read.parquet(f"{path}/marks")
    originals = sketches.groupBy("digest").agg(F.min("doc_id").alias("original"))
    copies = (sketches.select("doc_id", "digest").join(originals, "digest")
              .groupBy("doc_id").agg(F.min(F.col("original") < F.col("doc_id")).alias("copied")).filter("copied").select("doc_id"))
    copies.write.parquet(f"{path}/copies")
    copies = docs.sparkSession.read.parquet(f"{path}/copies")
    marked = sketches.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("marks").alias("mark"))
    shared = (marked.groupBy("mark").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
              .filter("low < high").select("mark"))
    per_doc = marked.join(shared, "mark").groupBy("doc_id").agg(F.collect_list("mark").alias("marks"))
    suffixes = texts.join(per_doc, "doc_id").mapInArrow(_suffixes(window), "head int, tail long, doc_id long, pos int")
    order = ["head", "tail", "doc_id"]
    node = [F.when(~F.col("sure"), F.col(c)).alias(c) for c in ("head", "tail")]
    (suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_repeats, "head int, tail long, doc_id long, pos int, sure boolean")
     .select("doc_id", "pos", "sure", *node).write.parquet(f"{path}/repeats"))
    found = docs.sparkSession.read.parquet(f"{path}/repeats")
    # The few undecided rows of each range find their node among the last nodes of the other ranges.
    ends = found.filter("pos = -1").groupBy("head", "tail").agg(F.min("doc_id").alias("first"))
    decided = found.filter("pos >= 0 and not sure").join(ends, ["head", "tail"]).filter("first < doc_id")
    return (found.filter("sure").select("doc_id", "pos").union(decided.select("doc_id", "pos"))
            .union(copies.select("doc_id", F.lit(ALL).alias("pos"))))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the words of passages that a document with a smaller id also holds.

    A passage is ``window`` or more consecutive words, compared as they are.  ``docs`` needs ``doc_id`` (a whole
    number) and ``text``; other columns are kept.  The words left are joined by one blank, and ``n_words``
    (before) and ``n_removed`` are added or replaced.  Null texts have no words.  Rows without an id neither
    lose nor claim passages.  Rows repeated with one id are one document: no passage counts as a repeat of itself.
    """
    bound_batches(docs.sparkSession)
    places = repeated_windows(docs, window).groupBy("doc_id").agg(F.sort_array(F.collect_set("pos")).alias("at"))
    # A passage is a run of neighbouring windows; its first and last say it all.
    path = work_path(docs.sparkSession, "passage-bounds")
    (places.select("doc_id", F.expr("filter(at, (p, i) -> i = 0 or at[i - 1] < p - 1)").alias("_firsts"),
                   F.expr("filter(at, (p, i) -> i = size(at) - 1 or at[i + 1] > p + 1)").alias("_lasts"))
     .write.parquet(path))
    bounds = docs.sparkSession.read.parquet(path)
    cleaned = docs.join(bounds, "doc_id", "left").withColumn("_clean", _without_passages(window)("text", "_firsts", "_lasts"))
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    return cleaned.select(*[F.col("_clean.text").alias(c) if c == "text" else F.col(c) for c in columns],
                          "_clean.n_words", "_clean.n_removed")
