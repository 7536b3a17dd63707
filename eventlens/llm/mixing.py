"""Mix sources to target weights, to the word.

Each document gets a random but repeatable place in its source.  Running word counts along
that order tell where a source's budget ends, and the document there is taken in part, so
a source's share is met exactly.  A budget above the source's size repeats the source in
whole epochs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.prefix import hash_order, join_null_safe, running_total

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   max_epochs: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of one row per source (``source, source_size``).

    ``weights`` are dealt to the sources in name order (null last) and repeat.  The targets sum to
    ``share`` of all sizes.  A target stops at ``max_epochs`` times its source's size, and what
    is left over goes to the other sources by weight, until none is above its limit.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.select(
        "source", "source_size", (F.col("source_size") * F.lit(float(max_epochs))).alias("limit"),
        F.element_at(table, (F.row_number().over(named) - 1) % len(weights) + 1).alias("weight"))
    # With sources in the order in which they reach their limits, the words per unit of weight left
    # for the rest rise until the last source that is cut off, and fall afterwards.
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return (weighed.withColumn("rate", left / weight_left)
            .withColumn("rate", F.max("rate").over(everything))
            .select("source", "source_size", F.least("limit", F.col("rate") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                max_epochs: float = 2.0, seed: int = 17) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (words the mix takes) to each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; its other columns are kept, and columns of
    the four names are replaced.  A null or empty text has no words and takes none.  Documents of
    null source form a source of their own.  Repeated rows are taken one by one.  Runs agree.
    """
    counted = docs.withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
        "_order": hash_order(seed, F.col("doc_id"))})
    sizes = counted.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = running_total(counted.drop("source_size", "target", "taken"), ["source"], "_order", ["doc_id", "size"],
                           F.col("size"), "_before")
    budget = F.round("target").cast("long")
    last = F.greatest(F.lit(0), F.least(F.col("size"), budget % F.col("source_size") - F.col("_before")))
    taken = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as long) div source_size") * F.col("size") + last)
    return (join_null_safe(placed, source_targets(sizes, weights, share, max_epochs), ["source"])
            .withColumn("taken", F.coalesce(taken, F.lit(0)).cast("long"))
            .drop("_before", "_order"))


def draw_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: one row per copy taken, with the columns of ``docs``.

    A document taken twice comes twice; where a budget ends inside a document, that copy's text
    stops after the last word within the budget.  ``options`` are those of ``mix_sources``.
    """
    words = F.least(F.col("size"), F.col("taken") - F.col("_copy") * F.col("size"))
    start = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), words.cast("string"), F.lit("}+"))
    copies = (mix_sources(docs, **options).filter("taken > 0")
              .withColumn("_copy", F.explode(F.expr("sequence(0, (taken - 1) div size)")))
              .withColumn("_text", F.when(words < F.col("size"), F.call_function("regexp_extract", F.col("text"), start, F.lit(0))).otherwise(F.col("text"))))
    text = {"text": F.col("_text"), "n_chars": F.char_length("_text").cast("long")}
    return copies.select(*[text[c].alias(c) if c in text else F.col(c) for c in docs.columns])
