"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked if their sets of word shingles overlap by at least the wanted share of their
union.  Candidates come from tables in which similar documents fall into one bucket.  A table's key joins
an entry of one small collection of minhashes with an entry of another, so 8 + 8 entries key 64 tables and
the minhashes to compute grow with the square root of the number of tables.

Documents of equal sets are one node.  First, eight of the tables link each node with one leader of its bucket,
which joins most groups.  Then every pair of one bucket that is still in two components is examined.  For this,
nodes meet by the entries of the first collection, eight times each and not once per table, in blocks of bounded
size.  Sets whose sizes rule a link out, or that agree in hardly any entry beyond the two of one table, are
not fetched; every other link is confirmed on the full sets, and linked nodes form components.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType

from eventlens.llm.batches import bound_batches, released
from eventlens.llm.words import WordNumbers, runs
from eventlens.session import work_path

ENTRIES = 8
PER_ENTRY = 2
SIMILARITY = 80
#: Entries, of all 16, in which two sets agree at least if they are to be compared.  Of pairs that overlap by
#: 80 % of their union, 3 in 100,000 agree in fewer; unrelated texts of one bucket mostly agree in just two.
AGREEING = 3
#: Nodes whose entries, and shingles whose sets, are compared in one block.  Larger groups are dealt over several.
BLOCK_NODES, BLOCK_SHINGLES = 4_000, 1_000_000
_MIX = np.random.default_rng(20240301).integers(1, 2 ** 63, size=(2, 2 * ENTRIES * PER_ENTRY), dtype=np.uint64) | np.uint64(1)


class Shingler:
    """Turns texts into sorted arrays of shingle numbers."""

    def __init__(self, words: int):
        self._words, self._numbers = words, WordNumbers()

    def shingles(self, text: str | None) -> np.ndarray:
        """Distinct runs of words (A-Z in lower case); a shorter text is one run, an empty one has none."""
        numbers = self._numbers((text or "").encode().lower().split())
        return np.unique(runs(numbers, min(self._words, len(numbers)))) if len(numbers) else numbers


def entries(shingles: np.ndarray) -> np.ndarray:
    """The two collections: each entry combines two minhashes of the set."""
    lowest = np.full(_MIX.shape[1], np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(shingles), 4096):
        mixed = shingles[start:start + 4096, None] * _MIX[0] + _MIX[1]
        lowest = np.minimum(lowest, (mixed ^ (mixed >> np.uint64(32))).min(axis=0))
    return np.array([runs(pair, PER_ENTRY)[0] for pair in lowest.reshape(-1, PER_ENTRY)]).view(np.int64)


def _sketches(words: int):
    @F.arrow_udf("struct<n_shingles:long,node:binary,entries:array<long>>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(words)
        for batch in released(batches):
            counts, digests, keys = [], [], []
            for text in batch:
                found = shingler.shingles(text.as_py())
                counts.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                keys.append(entries(found) if len(found) else None)
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["n_shingles", "node", "entries"])
    return sketch


def _packed_sets(words: int):
    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shingler = Shingler(words)
        for batch in released(batches):
            yield pa.array((shingler.shingles(text.as_py()).tobytes() for text in batch), size=len(batch), type=pa.binary())
    return packed


def _similar(similarity: int):
    @F.arrow_udf(BooleanType())
    def similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for ones, others in released(batches):
            out = []
            for one, other in zip(ones, others):
                a, b = np.frombuffer(one.as_py(), np.uint64), np.frombuffer(other.as_py(), np.uint64)
                both = len(np.intersect1d(a, b, assume_unique=True))
                out.append(100 * both >= similarity * (len(a) + len(b) - both))
            yield pa.array(out, pa.bool_())
    return similar


def _partners(one: int, table: int, components: np.ndarray, sizes: np.ndarray, entries: np.ndarray, similarity: int) -> np.ndarray:
    """Later members of a block that may be linked with member ``one`` and are not in its component yet.

    Members of a block agree in entry ``table``.  Pairs that agree in an earlier one are left to that entry's block.
    """
    same = entries[one + 1:] == entries[one]
    size, others = sizes[one], sizes[one + 1:]
    possible = ((components[one + 1:] != components[one]) & (same.sum(axis=1) >= AGREEING)
                & same[:, ENTRIES:].any(axis=1) & ~same[:, :table].any(axis=1)
                & (np.minimum(size, others) * 100 >= np.maximum(size, others) * similarity))
    return one + 1 + np.flatnonzero(possible)


def _columns(members: pa.ListScalar) -> list:
    """Ids, components, sizes and entries of a block's members, and whatever column follows."""
    ids, components, sizes, entries, *more = members.values.flatten()
    return [ids.to_numpy(), components.to_numpy().copy(), sizes.to_numpy(),
            entries.flatten().to_numpy().reshape(len(ids), -1), *more]


def _promising(similarity: int):
    @F.arrow_udf("array<long>")
    def promising(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        """Ids of the members that may be linked with another one."""
        for tables, blocks in released(batches):
            out = []
            for table, members in zip(tables.to_pylist(), blocks):
                ids, *columns = _columns(members)
                found = np.zeros(len(ids), bool)
                for one in range(len(ids) - 1):
                    partners = _partners(one, table, *columns, similarity)
                    found[partners] = True
                    found[one] |= len(partners) > 0
                out.append(ids[found])
            yield pa.array(out, pa.list_(pa.int64()))
    return promising


def _links(similarity: int):
    @F.arrow_udf("array<struct<a:long,b:long>>")
    def links(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        """Links that join all members of a block which similar sets connect."""
        for tables, blocks in released(batches):
            out = []
            for table, members in zip(tables.to_pylist(), blocks):
                ids, components, sizes, entries, packed = _columns(members)
                sets = [np.frombuffer(one.as_buffer(), np.uint64) for one in packed]
                numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
                sets = np.split(numbers, np.cumsum([len(one) for one in sets])[:-1])
                marked, joined = np.zeros(len(numbers), bool), []
                for one in range(len(ids) - 1):
                    partners = _partners(one, table, components, sizes, entries, similarity)
                    marked[sets[one]] = True
                    both = np.array([np.count_nonzero(marked[sets[other]]) for other in partners], np.int64)
                    marked[sets[one]] = False
                    similar = partners[100 * both >= similarity * (sizes[one] + sizes[partners] - both)]
                    for other in similar:
                        if components[other] != components[one]:
                            joined.append({"a": ids[one], "b": ids[other]})
                            components[components == components[other]] = components[one]
                out.append(joined)
            yield pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))
    return links


def _blocks(members: DataFrame, weight, most: int) -> DataFrame:
    """``members`` of groups (``table, entry``) with the ``block`` they are compared in.

    A group that weighs more than ``most`` is cut into parts, and each two parts meet in a block of about that weight.
    """
    parts = F.when(F.col("_weight") > most, F.ceil(F.col("_weight") * 2 / most)).otherwise(1)
    groups = members.groupBy("table", "entry").agg(F.sum(weight).alias("_weight")).select("table", "entry", parts.alias("_parts"))
    dealt = members.join(groups, ["table", "entry"]).withColumn("_part", F.pmod(F.xxhash64("id"), "_parts"))
    met = F.expr("""if(_parts = 1, array(0L), transform(filter(sequence(0L, _parts - 1), other -> other <> _part),
                                                        other -> least(_part, other) * _parts + greatest(_part, other)))""")
    return dealt.withColumn("block", F.explode(met)).drop("_parts", "_part")


class _Tables:
    """Intermediate tables of one run, each in a folder of its own."""

    def __init__(self, docs: DataFrame):
        self._spark, self._folder, self._numbers = docs.sparkSession, work_path(docs.sparkSession, "near-dedup"), itertools.count()

    def store(self, table: DataFrame) -> DataFrame:
        path = f"{self._folder}/{next(self._numbers)}"
        table.write.parquet(path)
        return self._spark.read.schema(table.schema).parquet(path)


def components(links: DataFrame, store) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``): the smallest node it can reach.

    Each step hangs a node's larger neighbours, then its smaller ones, on the smallest of them, until
    every component is a star.  ``store`` writes a table and reads it back.
    """
    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        sides = edges.select("a", "b")
        around = sides.union(edges.select(F.col("b"), F.col("a"))) if larger else sides
        lowest = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        moved = around.filter("b > a" if larger else "b < a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        return (moved if larger else moved.union(lowest.select("a", F.col("low").alias("b")))).filter("a > b").distinct()

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    before = None
    while True:
        edges = store(hang(hang(edges, larger=True), larger=False))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def near_duplicates(docs: DataFrame, words: int = 5, similarity: int = SIMILARITY) -> DataFrame:
    """The component of near-duplicates that each document belongs to.

    ``docs`` needs ``doc_id`` and ``text``; shingles are runs of ``words`` words and ``similarity`` is the least
    share of the union in percent.  Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest id that links
    lead to) and ``kept`` (whether that is the document's own).  Documents without words are linked with nothing,
    nor are rows without an id.  Rows repeated with one id are one document and share its component.
    """
    bound_batches(docs.sparkSession)
    tables = _Tables(docs)
    sketches = tables.store(docs.select("doc_id", _sketches(words)("text").alias("sketch")).select("doc_id", "sketch.*"))
    nodes = tables.store(sketches.filter("node is not null and doc_id is not null").groupBy("node")
                         .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("size"), F.first("entries").alias("entries")))
    texts = docs.select(F.col("doc_id").alias("id"), "text").filter("text is not null")

    def likely(pairs: DataFrame) -> DataFrame:
        """Those of the pairs ``a, b`` whose sizes and entries allow a link."""
        one, other = (nodes.select(F.col("id").alias(side), F.struct("size", "entries").alias(f"_{side}")) for side in "ab")
        agreeing = F.size(F.filter(F.zip_with("_a.entries", "_b.entries", lambda x, y: x == y), lambda same: same))
        sizes = F.least("_a.size", "_b.size") * 100 >= F.greatest("_a.size", "_b.size") * similarity
        return pairs.join(one, "a").join(other, "b").filter(sizes & (agreeing >= AGREEING)).select("a", "b")

    def packed_sets(ids: DataFrame) -> DataFrame:
        """``id, shingles`` of the wanted documents."""
        # Stored, so that Spark knows how many they are: few ids travel to the texts, many ids meet them in a shuffle.
        wanted = tables.store(ids)
        return tables.store(texts.join(wanted, "id", "left_semi").select("id", _packed_sets(words)("text").alias("shingles")))

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Those of the pairs ``a, b`` whose sets are similar."""
        pairs = tables.store(likely(pairs))
        sets = packed_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("one")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("other")), "b"))
        return tables.store(both.filter(_similar(similarity)("one", "other")).select("a", "b"))

    def pair(one: str, other: str) -> list:
        return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]

    some = nodes.select("id", F.col("id").alias("component"), F.explode(F.expr(
        f"transform(sequence(1, {ENTRIES}), i -> xxhash64(i, entries[i - 1], entries[{ENTRIES} + i - 1]))")).alias("key"))
    # One order for all tables: a group mostly has the same leader in each, so its members are compared once.
    leader = F.max(F.struct(F.xxhash64("id"), "id"))["id"]
    leaders = some.groupBy("key").agg(F.count(F.lit(1)).alias("members"), leader.alias("leader")).filter("members > 1")
    links = confirmed(some.join(leaders, "key").filter("id <> leader").select(*pair("id", "leader")).distinct())
    found = components(links, tables.store)

    placed = (nodes.join(found.withColumnRenamed("node", "id"), "id", "left")
              .select("id", F.coalesce("component", "id").alias("component"), "size", "entries"))
    every = placed.select("id", "component", F.posexplode(F.slice("entries", 1, ENTRIES)).alias("table", "entry"))
    several = (every.groupBy("table", "entry").agg(F.min("component").alias("low"), F.max("component").alias("high"))
               .filter("low < high").select("table", "entry"))
    members = tables.store(every.join(several, ["table", "entry"]).select("table", "entry", "id"))

    def compared(members: DataFrame, compare, *columns: str) -> DataFrame:
        """``table, entry, found``: what ``compare`` finds in each block."""
        block = F.collect_list(F.struct("id", "component", "size", "entries", *columns)).alias("members")
        return (members.repartition("table", "entry", "block")  # else a layout by group would put all its blocks in one task
                .groupBy("table", "entry", "block").agg(block)
                .select("table", "entry", F.explode(compare(similarity)("table", "members")).alias("found")))

    promising = tables.store(compared(_blocks(members, F.lit(1), BLOCK_NODES).join(placed, "id"), _promising)
                             .select("table", "entry", F.col("found").alias("id")).distinct())
    sets = packed_sets(promising.select("id").distinct()).join(placed, "id")
    weighed = _blocks(promising.join(placed.select("id", "size"), "id"), F.col("size"), BLOCK_SHINGLES).drop("size")
    more = tables.store(compared(weighed.join(sets, "id"), _links, "shingles").select("found.*"))
    # Found components are links already: stars, far fewer than all links confirmed before.
    found = components(more.union(found.select(F.col("component").alias("a"), F.col("node").alias("b"))), tables.store)
    classes = (nodes.select("node", "id").join(found.withColumnRenamed("node", "id"), "id", "left")
               .select("node", F.coalesce("component", "id").alias("component_id")))
    out = sketches.select("doc_id", "n_shingles", "node").join(classes, "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, similarity: int = SIMILARITY) -> DataFrame:
    """``docs`` with one document, that of the smallest id, left of each component of near-duplicates."""
    found = near_duplicates(docs, words, similarity).filter("not kept").select("doc_id").distinct()
    dropped = _Tables(docs).store(found)
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
