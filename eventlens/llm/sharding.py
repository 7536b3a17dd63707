"""Placing documents in shards by weighted hash draws down a tree of regions, racks and shards.

At each level every child draws a number from the document's key and the child's name, scaled by
the child's weight, and the smallest draw wins.  A child's draw depends on nothing but its own
name and weight, so a change of weights moves documents only into or out of the changed subtree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.prefix import hash_order, running_total

#: region -> rack -> shard -> weight
EIGHT_SHARDS = {
    "region-0": {"rack-0": {0: 1.0, 1: 1.0}, "rack-1": {2: 1.0, 3: 1.0}},
    "region-1": {"rack-2": {4: 1.0, 5: 1.0}, "rack-3": {6: 1.0, 7: 1.0}},
}


def grow(tree: dict) -> dict:
    """``tree`` with one more shard of weight 1, in a region of its own: documents move only into it."""
    shard = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return {**tree, f"region-{len(tree)}": {f"rack-for-{shard}": {shard: 1.0}}}


def weight(node) -> float:
    """Total weight of the shards below a node."""
    return sum(map(weight, node.values())) if isinstance(node, dict) else float(node)


def shard_of(key: Column, tree: dict) -> Column:
    """The shard that ``key`` falls to: a descent by the smallest weighted draw at each level."""
    children = [(name, node) for name, node in tree.items() if weight(node) > 0]
    draws = []
    for place, (name, _) in enumerate(children):
        number = F.shiftrightunsigned(F.xxhash64(F.lit(str(name)), key), 11)  # 53 bits fit a double exactly
        chance = (number.cast("double") + 0.5) / F.lit(float(2 ** 53))
        draws.append(F.struct((-F.log(chance) / F.lit(weight(children[place][1]))).alias("draw"), F.lit(place).alias("place")))
    winner = (F.least(*draws) if len(draws) > 1 else draws[0])["place"]
    chosen = None
    for place, (name, node) in enumerate(children):
        below = shard_of(key, node) if isinstance(node, dict) else F.lit(int(name))
        chosen = F.when(winner == place, below) if chosen is None else chosen.when(winner == place, below)
    return chosen


def shard_documents(docs: DataFrame, tree: dict = EIGHT_SHARDS) -> DataFrame:
    """Shard and place of each document, and the shard it would have with one more shard.

    ``docs`` needs ``doc_id`` and ``text``.  Returns ``doc_id``, ``size`` (UTF-8 bytes plus one),
    ``text_crc32``, ``law``, ``shard``, ``slot`` (places in a shard, without gaps from 0) and
    ``grown_shard``.  Only the id and the tree decide, so rows with one id share a shard (each
    with a slot of its own) and null ids share one too.  A null text is empty.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    placed = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                         F.lit("key").alias("law"), shard_of(F.col("doc_id"), tree).alias("shard"),
                         shard_of(F.col("doc_id"), grow(tree)).alias("grown_shard"),
                         hash_order(29, F.col("doc_id")).alias("_order"))
    return (running_total(placed, ["shard"], "_order", ["doc_id", "text_crc32", "size"], F.lit(1), "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard"))
