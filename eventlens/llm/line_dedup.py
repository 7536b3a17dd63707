"""Remove lines that many documents repeat, with an index that grows batch by batch.

The index holds sorted runs of line keys.  Each batch of documents adds one run: its distinct keys,
how many documents hold each, and the largest id among them.  When a level has collected several runs
they are merged into one run of the next level, so a key stands in few runs however many batches came.
Documents are then cleaned by a merge anti-join of their lines with the runs: a line goes if enough
documents hold it and its own document is not the last of them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.batches import bound_batches
from eventlens.llm.prefix import join_null_safe
from eventlens.session import work_path

BLANKS = " \t\n\x0b\x0c\r"
MIN_LENGTH = 40
MIN_DOCUMENTS = 5
ROW = ["doc_id", "fingerprint"]


def line_key(line: str, min_length: int = MIN_LENGTH) -> bytes | None:
    """128-bit digest of a line without blanks at its ends and with A-Z in lower case; None for short lines."""
    stripped = line.strip(BLANKS)
    return xxhash.xxh3_128_digest(stripped.encode().lower()) if len(stripped) >= min_length else None


def _line_keys(min_length: int):
    @F.arrow_udf("array<struct<pos:int,first:boolean,key:binary>>")
    def keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ends, places, firsts, digests = [0], [], [], []
            for text in batch:
                seen = set()
                for place, line in enumerate((text.as_py() or "").split("\n")):
                    key = line_key(line, min_length)
                    if key is not None:
                        places.append(place)
                        firsts.append(key not in seen)
                        digests.append(key)
                        seen.add(key)
                ends.append(len(places))
            lines = pa.StructArray.from_arrays(
                [pa.array(places, pa.int32()), pa.array(firsts, pa.bool_()), pa.array(digests, pa.binary())],
                names=["pos", "first", "key"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines)
    return keys


def _kept_lines(min_length: int):
    @F.arrow_udf("struct<text:string,n_lines:long,n_dropped:long>")
    def keep(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, kept_places in batches:
            out, totals, dropped = [], [], []
            for text, places in zip(texts, kept_places):
                lines, kept = (text.as_py() or "").split("\n"), set(places.as_py() or ())
                stay = [place in kept or len(line.strip(BLANKS)) < min_length for place, line in enumerate(lines)]
                out.append("\n".join(itertools.compress(lines, stay)))
                totals.append(len(lines))
                dropped.append(len(lines) - sum(stay))
            yield pa.StructArray.from_arrays(
                [pa.array(out, pa.string()), pa.array(np.array(totals, dtype=np.int64)),
                 pa.array(np.array(dropped, dtype=np.int64))], names=["text", "n_lines", "n_dropped"])
    return keep


class LineRuns:
    """Levels of sorted runs of line keys, kept as Parquet tables in a folder of their own."""

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 2):
        self._spark, self._folder, self._fanout = spark, folder, fanout
        self._levels: list[list[str]] = []
        self._written = 0

    def _write(self, summary: DataFrame, level: int) -> None:
        """Store a run sorted by key; merge the level into the next one when it is full."""
        path = f"{self._folder}/run-{self._written}"
        self._written += 1
        summary.repartitionByRange("key").sortWithinPartitions("key").write.parquet(path)
        while len(self._levels) <= level:
            self._levels.append([])
        self._levels[level].append(path)
        if len(self._levels[level]) >= self._fanout:
            full, self._levels[level] = self._levels[level], []
            self._write(self._merged(full), level + 1)

    def _merged(self, paths: list[str]) -> DataFrame:
        return (self._spark.read.parquet(*paths).groupBy("key")
                .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc")))

    def add(self, lines: DataFrame) -> None:
        """Add the lines of one batch of documents (``doc_id, first, key``) as a run."""
        self._write(lines.groupBy("key").agg(F.sum(F.col("first").cast("long")).alias("n_docs"),
                                             F.max("doc_id").alias("last_doc")), 0)

    def new_lines(self, lines: DataFrame, min_documents: int) -> DataFrame:
        """Lines that stay: too few documents hold them, or theirs is the last that does."""
        runs = [path for level in self._levels for path in level]
        repeated = self._merged(runs).filter(F.col("n_docs") >= min_documents)
        return join_null_safe(lines, repeated, ["key"], "left_anti",
                              lambda run: ~lines["doc_id"].eqNullSafe(run["last_doc"]))


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS,
                        batches: int = 4) -> DataFrame:
    """``docs`` without lines that at least ``min_documents`` documents hold, except in the last of these.

    Lines are compared without blanks at the ends and with A-Z in lower case; lines under ``min_length``
    characters always stay.  ``docs`` needs ``doc_id`` and ``text``; other columns are kept, and
    ``n_lines`` (before) and ``n_dropped`` are added or replaced.  A null or empty text is one empty line.
    Each row counts as a document, so rows repeated with one id hold a line as often as they occur, and
    the last document's line stays in all rows of its id.  A null id comes before all others.
    """
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "line-runs")
    bound_batches(spark)
    rows = docs.withColumn("fingerprint", F.xxhash64("text"))
    (rows.select(*ROW, F.pmod(F.xxhash64("doc_id"), F.lit(batches)).alias("batch"),
                 F.explode(_line_keys(min_length)("text")).alias("line"))
     .select(*ROW, "batch", "line.*").write.partitionBy("batch").parquet(f"{folder}/lines"))
    schema = f"{docs.select('doc_id').schema[0].name} {docs.schema['doc_id'].dataType.simpleString()}, " \
             "fingerprint long, pos int, first boolean, key binary, batch int"
    lines = spark.read.schema(schema).parquet(f"{folder}/lines")
    runs = LineRuns(spark, folder)
    for batch in range(batches):
        runs.add(lines.filter(F.col("batch") == batch))
    kept = runs.new_lines(lines, min_documents).groupBy(*ROW).agg(F.collect_set("pos").alias("_kept"))
    cleaned = join_null_safe(rows, kept, ROW, "left").withColumn("_clean", _kept_lines(min_length)("text", "_kept"))
    columns = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return cleaned.select(*[F.col("_clean.text").alias(c) if c == "text" else F.col(c) for c in columns],
                          "_clean.n_lines", "_clean.n_dropped")
