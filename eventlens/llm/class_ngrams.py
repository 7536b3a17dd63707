"""Language-model scores from a class-based bigram model (Brown et al., 1992).

Every word belongs to one of a few classes.  A word's probability is that of its class after the class before it,
times that of the word within its class, so what follows a rare word is known from its whole class.
Classes are found by exchange: each word moves to the class that makes its neighbours most likely, given
where all other words are; all words move at once, a few times over.

Texts are packed into blocks of about a million words, numbered within the block.  In each pass a block
sends, for each of its words, how often which class stood before and after it; words are dealt to
buckets by their digest, a bucket adds up what all blocks say of its words and answers with one byte
per block and word.  Blocks are stored bucketed by their number, so that the answers travel to them and not they to the
answers.  Only figures per pair of classes reach the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.batches import bound_batches
from eventlens.session import work_path

#: Word classes, the first of which holds only the end of a text; at most 128.
CLASSES = 64
PASSES = 3
#: Words of a block, and about how many entries (one per block and distinct word) a bucket holds.
BLOCK_WORDS = 1_000_000
BUCKET_ENTRIES = 500_000
WORDS_AT_ONCE = 4096
#: Weight of a class's overall share where the class before it was seldom seen.
SMOOTHING = 10.0
END = b""
_END_DIGEST = xxhash.xxh3_64_intdigest(END)

PACKED = "pack long, digests binary, words binary, ids array<long>, lengths array<int>, learned array<boolean>"
SCORED = ("doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents: digests of the distinct words, and each text as word numbers ending with 0."""
    def packed() -> pa.RecordBatch:
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))
        place = TaskContext.get().partitionId() << 32 | number
        columns = [place, digests.tobytes(), np.concatenate(texts).tobytes(), ids, [len(t) for t in texts], learned]
        return pa.RecordBatch.from_arrays(
            [pa.array([c], t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()),
                                                        pa.list_(pa.int32()), pa.list_(pa.bool_())))],
            names=["pack", "digests", "words", "ids", "lengths", "learned"])

    number, size, names, texts, ids, learned = 0, 0, {END: 0}, [], [], []
    for batch in batches:
        for doc_id, text, learn in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "learned"))):
            words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
            words.append(END)
            texts.append(np.fromiter((names.setdefault(w, len(names)) for w in words), np.int32, len(words)))
            ids.append(doc_id)
            learned.append(learn)
            size += len(words)
            if size >= BLOCK_WORDS:
                yield packed()
                number, size, names, texts, ids, learned = number + 1, 0, {END: 0}, [], [], []
    if texts:
        yield packed()


class Block:
    """A block of texts with the present class and, once known, the count of each of its words."""

    def __init__(self, row: dict, classes: int):
        self.row = row
        self.digests = np.frombuffer(row["digests"], np.uint64)
        self.words = np.frombuffer(row["words"], np.int32)
        self.order = np.argsort(self.digests)
        self.counts = np.zeros(len(self.digests), np.int64)
        if row.get("answers") is None:
            self.classes = (1 + self.digests % np.uint64(classes - 1)).astype(np.uint8)
            self.classes[0] = 0
        else:
            answers = sorted(row["answers"], key=lambda a: a["bucket"])
            self.classes = np.empty(len(self.digests), np.uint8)
            self.classes[self.order] = np.frombuffer(b"".join(a["classes"] for a in answers), np.uint8)
            self.counts[self.order] = np.frombuffer(b"".join(a["counts"] for a in answers), np.int64)

    def learned_words(self) -> np.ndarray:
        return self.words[np.repeat(np.array(self.row["learned"], dtype=bool), self.row["lengths"])]


def _blocks(batches: Iterator[pa.RecordBatch], classes: int) -> Iterator[Block]:
    for batch in batches:
        for number in range(batch.num_rows):
            yield Block(batch.slice(number, 1).to_pylist()[0], classes)


def transitions(blocks: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows each other one; the class of the end also stands before a text."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(classes * classes, np.int64)
        for block in _blocks(batches, classes):
            after = block.classes[block.learned_words()].astype(np.int64)
            total += np.bincount(np.append(0, after[:-1])[:len(after)] * classes + after, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch({"pair": pa.array(seen, pa.int32()), "n": pa.array(total[seen])})

    out = np.zeros(classes * classes, np.int64)
    for pair, n in blocks.mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n")).collect():
        out[pair] = n
    return out.reshape(classes, classes)


def best_classes(word: np.ndarray, context: np.ndarray, n: np.ndarray, counts: np.ndarray, present: np.ndarray,
                 pairs: np.ndarray) -> np.ndarray:
    """The class among whose other words each word's neighbours are most likely.

    ``word``, ``context`` and ``n``, sorted by word, say how often a word stood before a class (its number) or after
    one (its number plus that of all classes); ``pairs`` counts the class transitions.  A word's own share is taken out of
    its present class.  As a class is judged by what it holds already, an empty one does not draw all words at once.
    """
    around, sizes = np.hstack([pairs, pairs.T]).astype(float), pairs.sum(axis=0).astype(float)
    overall = (np.append(sizes, sizes) + 1e-9) / max(sizes.sum(), 1)
    neighbours = np.log((around + overall) / (sizes[:, None] + 1)).T.astype(np.float32)
    own = present[word]
    without = (np.maximum(around[own, context] - n, 0) + overall[context]) / (np.maximum(sizes[own] - counts[word], 0) + 1)
    staying = np.bincount(word, n * np.log(without), minlength=len(counts))
    best = present.copy()
    bounds = np.searchsorted(word, np.arange(0, len(counts) + WORDS_AT_ONCE, WORDS_AT_ONCE))
    for start, end in zip(bounds[:-1], bounds[1:]):
        if start < end:
            firsts = np.flatnonzero(np.diff(word[start:end], prepend=-1))
            moved = word[start:end][firsts]
            gain = np.add.reduceat(neighbours[context[start:end]] * n[start:end, None].astype(np.float32), firsts, axis=0)
            gain[np.arange(len(moved)), present[moved]] = staying[moved]
            gain[:, 0] = -np.inf
            best[moved] = gain.argmax(axis=1)
    return best


def exchange(blocks: DataFrame, pairs: np.ndarray, bits: int) -> DataFrame:
    """One pass: the new class and the count of every word, as ``pack, bucket, classes, counts`` in order of digests.

    ``class_words`` and ``class_tokens``, given once per bucket, count each class's distinct words and its tokens.
    """
    classes = len(pairs)
    buckets = 1 << bits

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, classes):
            rank = np.empty(len(block.order), np.int64)
            rank[block.order] = np.arange(len(rank))
            words = block.learned_words()
            ranks, kinds = rank[words] * 2 * classes, block.classes[words].astype(np.int64)
            keys, n = np.unique(np.concatenate([ranks[:-1] + kinds[1:], ranks + classes + np.append(0, kinds[:-1])[:len(kinds)]]),
                                return_counts=True)
            digests = block.digests[block.order]
            counts = np.bincount(rank[words], minlength=len(rank))
            degree = np.bincount(keys // (2 * classes), minlength=len(rank))
            bounds = np.searchsorted(digests >> np.uint64(64 - bits) if bits else digests * np.uint64(0), np.arange(buckets + 1))
            ends = np.append(0, np.cumsum(degree))[bounds]
            parts = [[digests, bounds], [block.classes[block.order], bounds], [counts.astype(np.uint32), bounds],
                     [degree.astype(np.uint16), bounds], [(keys % (2 * classes)).astype(np.uint8), ends], [n.astype(np.uint32), ends]]
            held = np.flatnonzero(np.diff(bounds))
            yield pa.RecordBatch.from_arrays(
                [pa.array(held, pa.int32()), pa.array([block.row["pack"]] * len(held), pa.int64())]
                + [pa.array([values[at[b]:at[b + 1]].tobytes() for b in held], pa.binary()) for values, at in parts],
                names=["bucket", "pack", "digests", "present", "counts", "degree", "context", "n"])

    def answer(asked: pa.Table) -> pa.Table:
        def joined(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(b"".join(asked[name].to_pylist()), kind)

        digests = joined("digests", np.uint64)
        names, firsts, entry = np.unique(digests, return_index=True, return_inverse=True)
        counts = np.bincount(entry, joined("counts", np.uint32), minlength=len(names)).astype(np.int64)
        present = joined("present", np.uint8)[firsts].astype(np.int64)
        keys, pair = np.unique(np.repeat(entry, joined("degree", np.uint16)) * 2 * classes + joined("context", np.uint8),
                               return_inverse=True)
        n = np.bincount(pair, joined("n", np.uint32), minlength=len(keys)).astype(np.int64)
        best = best_classes(keys // (2 * classes), keys % (2 * classes), n, counts, present, pairs).astype(np.uint8)
        best[names == _END_DIGEST] = 0
        ends = np.cumsum([len(d) // 8 for d in asked["digests"].to_pylist()])
        known = counts > 0
        sums = [np.bincount(best[known], minlength=classes), np.bincount(best, counts, minlength=classes).astype(np.int64)]
        rows = asked.num_rows - 1
        return pa.table({
            "pack": asked["pack"], "bucket": asked["bucket"],
            "classes": pa.array([part.tobytes() for part in np.split(best[entry], ends[:-1])], pa.binary()),
            "counts": pa.array([part.tobytes() for part in np.split(counts[entry], ends[:-1])], pa.binary()),
            **{name: pa.array([values.tolist()] + [None] * rows, pa.list_(pa.int64()))
               for name, values in zip(("class_words", "class_tokens"), sums)}})

    return blocks.mapInArrow(ask, "bucket int, pack long, digests binary, present binary, counts binary, degree binary, "
                                  "context binary, n binary").groupBy("bucket").applyInArrow(
        answer, "pack long, bucket int, classes binary, counts binary, class_words array<long>, class_tokens array<long>")


def class_lifts(pairs: np.ndarray, share: np.ndarray) -> np.ndarray:
    """How much likelier each class is after each other one than by its overall share of the words."""
    return (pairs / share + SMOOTHING) / (pairs.sum(axis=1, keepdims=True) + SMOOTHING)


def _stored_blocks(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The packed texts, bucketed by ``pack``."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"packed_texts_{uuid.uuid4().hex}"
    (docs.mapInArrow(pack_texts, PACKED).repartition(buckets, "pack").write.bucketBy(buckets, "pack")
     .option("compression", "zstd").option("path", work_path(spark, "packed-texts")).saveAsTable(name))
    return spark.table(name)


def score_texts(docs: DataFrame, learn_from: Column | None = None, classes: int = CLASSES,
                passes: int = PASSES) -> DataFrame:
    """Log probability of every whole text, learned from the rows where ``learn_from`` holds (all by default).

    ``docs`` needs ``doc_id`` (a whole number) and ``text``; other columns are not carried.  Tokens are the words between
    ASCII white space, A-Z lower-cased, then one end; null and empty texts hold the end only.  Returns per row ``doc_id``,
    ``learned``, ``n_tokens``, ``n_known`` (tokens that occur in what was learned from), ``train_tokens``,
    ``base_score`` (log10 probability by counts plus one, each word alone) and ``score`` (by the class model).  Perplexity is ``10 ** (-score /
    n_tokens)``.  All unseen words together are as likely as in the base score, and leave
    the class before the next word as it was.  Repeated rows each count.  An empty table gives no rows.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    learn = F.lit(True) if learn_from is None else F.coalesce(learn_from, F.lit(False))
    stored = _stored_blocks(spark, docs.select("doc_id", "text", learn.alias("learned")))
    entries = stored.agg(F.sum(F.octet_length("digests") / 8)).first()[0] or 0
    bits = max(int(entries // BUCKET_ENTRIES), 0).bit_length()
    blocks = stored
    for _ in range(passes):
        path = work_path(spark, "word-classes")
        exchange(blocks, transitions(blocks, classes), bits).write.parquet(path)
        answers = spark.read.parquet(path)
        blocks = stored.join(answers.groupBy("pack").agg(F.collect_list(F.struct("bucket", "classes", "counts")).alias("answers")), "pack")
    pairs = transitions(blocks, classes).astype(float)
    sums = (answers.filter("class_words is not null").select(F.posexplode(F.arrays_zip("class_words", "class_tokens")))
            .groupBy("pos").agg(F.sum("col.class_words"), F.sum("col.class_tokens")).collect())
    distinct, tokens = np.zeros(classes), np.zeros(classes)
    for number, words, n in sums:
        distinct[number], tokens[number] = words, n
    train_tokens = int(tokens.sum())
    types = train_tokens + int(distinct.sum())
    lift = np.log10(class_lifts(pairs, np.maximum(tokens + distinct, 1e-9) / max(types, 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, classes):
            counts, kinds = block.counts[block.words], block.classes[block.words]
            known = counts > 0
            last = np.maximum.accumulate(np.where(known, np.arange(len(known)), -1))
            before = np.append(-1, last[:-1])
            base = np.log10((counts + 1) / (types + 1))
            better = base + np.where(known, lift[np.where(before < 0, 0, kinds[before]), kinds], 0)
            lengths = np.array(block.row["lengths"])
            starts = np.cumsum(lengths) - lengths
            yield pa.record_batch({
                "doc_id": pa.array(block.row["ids"], pa.int64()), "learned": pa.array(block.row["learned"]),
                "n_tokens": pa.array(lengths, pa.int64()), "n_known": pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                "train_tokens": pa.array(np.full(len(lengths), train_tokens)),
                "base_score": pa.array(np.add.reduceat(base, starts)), "score": pa.array(np.add.reduceat(better, starts))})

    return blocks.mapInArrow(score, SCORED)
