"""Exact duplicates by naming text blocks with integers.

A text is cut into blocks of a fixed number of bytes.  The distinct blocks are sorted (by
fingerprint, then content, so that the sort splits evenly) and numbered, so equal blocks share an
integer name and different blocks never do.  Adjacent
names are then paired and the pairs numbered in the same way, level by level, until each
text is left with one name.  Two texts of the same length are equal exactly when those
names are equal: no decision rests on a hash.

A text whose length and fingerprint occur once equals no other text, so it leaves before
the naming and only texts that may have a copy move their blocks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.prefix import join_null_safe
from eventlens.session import work_path

BLOCK_BYTES = 16_384
ROW = ["doc_id", "text_sha256"]


def _named(parts: DataFrame, content: list[str], path: str) -> DataFrame:
    """Replace the ``content`` columns by ``name``, the number of their value in sorted order; stored at ``path``."""
    spark = parts.sparkSession
    parts.write.parquet(f"{path}/parts")
    parts = spark.read.parquet(f"{path}/parts")
    names = (parts.select(*content).distinct().withColumn("place", F.xxhash64(*content))
             .repartitionByRange("place").sortWithinPartitions("place", *content)
             .select(*content, F.monotonically_increasing_id().alias("name")))
    parts.join(names, content).drop(*content).write.parquet(f"{path}/named")
    return spark.read.parquet(f"{path}/named")


def text_names(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, text_sha256, n_bytes, name`` per text: equal ``(n_bytes, name)`` means equal texts.

    ``texts`` holds ``doc_id, text_sha256, n_bytes, text`` with no null texts.
    """
    work = work_path(texts.sparkSession, "text-names")
    blocks = F.expr(f"""transform(sequence(0, greatest(n_bytes - 1, 0) div {block_bytes}),
                        i -> substring(cast(text as binary), cast(i * {block_bytes} + 1 as int), {block_bytes}))""")
    parts = texts.select(*ROW, "n_bytes", F.size(blocks).alias("n_parts"), F.posexplode(blocks).alias("pos", "block"))
    level = _named(parts, ["block"], f"{work}/0")
    done = level.filter("n_parts = 1")
    most = level.agg(F.max("n_parts")).first()[0] or 1
    for depth in range(1, math.ceil(math.log2(most)) + 1):
        pairs = (level.filter("n_parts > 1")
                 .groupBy(*ROW, "n_bytes", F.expr("(n_parts + 1) div 2").alias("n_parts"), F.expr("pos div 2").alias("pos"))
                 .agg(F.max(F.expr("if(pos % 2 = 0, name, null)")).alias("first"),
                      F.max(F.expr("if(pos % 2 = 1, name, -1)")).alias("second")))
        level = _named(pairs, ["first", "second"], f"{work}/{depth}")
        done = done.union(level.filter("n_parts = 1").select(*done.columns))
    return done.select(*ROW, "n_bytes", "name").distinct()


def exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: which document stands for all that share its text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``,
    ``keep_id`` (largest id of the group), ``group_size`` (documents with this text), ``kept``
    and ``text_sha256``.  A null text counts as empty.  Rows repeated with the same id and text
    are one document: each gets a result row, they count once, and they share one verdict.
    A null id is an id like any other, smaller than all numbers.  An empty table gives no rows.
    """
    texts = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
             .withColumns({"text_sha256": F.sha2("text", 256), "n_bytes": F.octet_length("text"),
                           "fingerprint": F.xxhash64("text")}))
    shared = texts.groupBy("fingerprint", "n_bytes").count().filter("count > 1").drop("count")
    names = text_names(texts.join(shared, ["fingerprint", "n_bytes"]).drop("fingerprint"), block_bytes)
    groups = names.groupBy("n_bytes", "name").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    members = names.join(groups, ["n_bytes", "name"]).select(*ROW, "keep_id", "group_size")
    return join_null_safe(texts.select(*ROW), members, ROW, "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the documents whose text a document with a larger id also holds."""
    dropped = exact_duplicates(docs, block_bytes).filter(~F.col("kept")).select("doc_id", "text_sha256").distinct()
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    kept = join_null_safe(docs.withColumn("text_sha256", digest), dropped, ROW, "left_anti")
    return kept.select(*docs.columns)
