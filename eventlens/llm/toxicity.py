"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Labels that say "not toxic" are never trusted as examples: the classifiers see toxic documents and a
sample of unlabelled ones, of which a known share (the class prior) is toxic too.  The risk of calling
unlabelled text toxic is therefore corrected by the part that toxic documents cause, and that corrected
part is kept from going below zero (non-negative positive-unlabelled learning).

A document is described by the beginnings of its words and by whole words, so inflected and compound
forms of an insult count as well.  Several linear classifiers are trained on the executors, each with its
own sample of unlabelled text, and their mean scores every whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from eventlens.llm.batches import bound_batches, released
from eventlens.llm.prefix import hash_order

WORD = re.compile(r"[^\W\d_]+")
STEMS = range(4, 8)
THRESHOLD = 0.3
MEMBERS = 3
#: Bounds of the training sample, for toxic documents and for unlabelled ones per classifier: rows, and bytes of text
#: at the documents' mean length.  Of a sampled document every word is learned from, however long it is.
SAMPLE = 6_000
SAMPLE_BYTES = 32 * 2 ** 20
REMEMBERED = 100_000


def word_features(word: str) -> list[int]:
    """Numbers of a lower-cased word's beginnings of 4 to 7 letters and of the word itself."""
    parts = [word[:n] for n in STEMS if len(word) >= n] + [word + " "]
    return [xxhash.xxh3_64_intdigest(part) >> 32 for part in parts]


def text_features(text: str | None) -> np.ndarray:
    """The distinct feature numbers of a text."""
    found: set[int] = set()
    for word in set(WORD.findall((text or "").lower())):
        found.update(word_features(word))
    return np.fromiter(found, dtype=np.uint32, count=len(found))


def _numbers(examples: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(examples.column("features").to_pylist()), dtype=np.uint32)


def fit(examples: pa.Table, prior: float, steps: int = 300, rate: float = 0.05, decay: float = 3e-3,
        lift: float = 1.5) -> tuple[np.ndarray, np.ndarray, float]:
    """Features, their weights and the bias of a linear classifier with the least corrected risk.

    ``examples`` has a row per document: whether it is ``toxic`` (else unlabelled), and its packed ``features``.  Only
    features of three toxic documents, and at least ``lift`` times as common in toxic as in unlabelled ones, are weighed;
    the others are left out batch by batch.
    """
    batches, is_toxic = examples.to_batches(), examples["toxic"].to_numpy()
    n_toxic, n_other = int(is_toxic.sum()), max(int((~is_toxic).sum()), 1)
    names, times = np.unique(np.concatenate([_numbers(b.filter(b.column("toxic"))) for b in batches]), return_counts=True)
    features = np.append(names[times >= 3].astype(np.int64), 2 ** 32)  # closed by a number that no feature has
    rows, columns, first = [], [], 0
    for batch in batches:
        numbers = _numbers(batch)
        places = np.searchsorted(features, numbers)
        held = features[places] == numbers
        lengths = pc.binary_length(batch.column("features")).to_numpy() // 4
        rows.append(np.repeat(np.arange(first, first + len(lengths), dtype=np.int32), lengths)[held])
        columns.append(places[held].astype(np.int32))
        first += len(lengths)
    rows, columns = np.concatenate(rows), np.concatenate(columns)
    in_toxic = np.bincount(columns[is_toxic[rows]], minlength=len(features))
    in_other = np.bincount(columns[~is_toxic[rows]], minlength=len(features))
    marks = (in_toxic > 0) & (in_toxic / n_toxic >= lift * (in_other + 0.5) / n_other)
    used = marks[columns]
    features, rows, columns = features[marks], rows[used], (np.cumsum(marks) - 1)[columns[used]]
    weights, bias = np.zeros(len(features)), np.log(prior / (1 - prior))
    share = np.where(is_toxic, 1 / n_toxic, 1 / n_other)
    mean, spread = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(rows, weights[columns], minlength=len(is_toxic)) + bias
        chance = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        cost_if_clean = -np.log1p(-np.minimum(chance, 1 - 1e-12)) * share
        corrected = cost_if_clean[~is_toxic].sum() - prior * cost_if_clean[is_toxic].sum()
        as_toxic, as_clean = prior * (chance - 1) * share, np.where(is_toxic, -prior, 1.0) * chance * share
        slope = np.where(is_toxic, as_toxic, 0) + as_clean if corrected >= 0 else -as_clean
        gradient = np.append(np.bincount(columns, slope[rows], minlength=len(features)) + decay * weights, slope.sum())
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient ** 2
        change = rate * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return features, weights, float(bias)


class Scorer:
    """Scores texts with one weight per feature; remembers the marked features of words it has seen."""

    def __init__(self, weights: dict[int, float], bias: float):
        self._weights, self._bias, self._seen = weights, bias, {}

    def _marks(self, word: str) -> tuple[int, ...]:
        marks = self._seen.get(word)
        if marks is None:
            if len(self._seen) > REMEMBERED:
                self._seen.clear()
            marks = self._seen[word] = tuple(f for f in word_features(word) if f in self._weights)
        return marks

    def score(self, text: str | None) -> float:
        found: set[int] = set()
        for word in set(WORD.findall((text or "").lower())):
            found.update(self._marks(word))
        return 1 / (1 + float(np.exp(-np.clip(self._bias + sum(map(self._weights.__getitem__, sorted(found))), -30, 30))))


@F.arrow_udf(BinaryType())
def _sample_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in released(batches):
        yield pa.array((text_features(text.as_py()).tobytes() for text in batch), size=len(batch), type=pa.binary())


def _sampled(docs: DataFrame, share: float, seed: int) -> DataFrame:
    """About that share of the rows, the same on every run."""
    return docs if share >= 1 else docs.filter(
        F.shiftrightunsigned(hash_order(seed, F.col("doc_id")), 11) < F.lit(int(share * 2 ** 53)))


def train(docs: DataFrame, toxic_ids: DataFrame, prior: float, sample: int = SAMPLE,
          members: int = MEMBERS) -> tuple[dict[int, float], float]:
    """Feature weights and bias, the mean of ``members`` classifiers.

    ``docs`` (``doc_id, text``) is the text to learn from and ``toxic_ids`` (``doc_id``) names its toxic
    documents; ``prior`` is the share of all documents that are toxic.  About ``sample`` toxic documents and as
    many unlabelled ones per classifier are used.  Without toxic documents every text scores 0.
    """
    texts = docs.select("doc_id", "text")
    total, size = texts.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    wanted = min(sample, SAMPLE_BYTES / max((size or 0) / max(total, 1), 1))
    known = toxic_ids.select("doc_id").distinct()
    chosen = _sampled(known, wanted / max(known.count(), 1), 3)
    toxic = texts.join(F.broadcast(chosen), "doc_id", "left_semi")  # no more than about `sample` ids
    others = _sampled(texts, wanted * members / max(total, 1), 5)
    every_member = F.explode(F.sequence(F.lit(0), F.lit(members - 1)))
    examples = (toxic.select("doc_id", F.lit(True).alias("toxic"), _sample_features("text").alias("features"))
                .select(every_member.alias("member"), "doc_id", "toxic", "features")
                .union(others.select(F.pmod(hash_order(7, F.col("doc_id")), F.lit(members)).cast("int"), "doc_id",
                                     F.lit(False), _sample_features("text"))))
    # Fitting adds up rounding errors in the order of the rows, so each member gets its examples in a fixed order.
    ordered = examples.repartition("member").sortWithinPartitions("member", "toxic", "doc_id").drop("doc_id")

    def fit_member(group: pa.Table) -> pa.Table:
        found = ([], [])
        if pc.any(group["toxic"]).as_py():
            features, weights, bias = fit(group, prior)
            found = np.append(features, -1), np.append(weights, bias)
        return pa.table({"feature": pa.array(found[0], pa.int64()), "weight": pa.array(found[1], pa.float64())})

    fitted = ordered.groupBy("member").applyInArrow(fit_member, "feature long, weight double")
    weights = {row.feature: row.weight / members for row in fitted.groupBy("feature").agg(F.sum("weight").alias("weight")).collect()}
    return weights, weights.pop(-1, -30.0)


def toxicity_score(docs: DataFrame, model: tuple[dict[int, float], float]) -> Column:
    """Column of scores from 0 to 1 of the whole ``text``; null and empty texts get the score of no evidence."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(*sent.value)
        for batch in released(batches):
            yield pa.array([scorer.score(text.as_py()) for text in batch], type=pa.float64())
    return score(docs["text"])


def score_documents(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.3).

    ``labels`` holds ``doc_id`` and ``toxic`` (0 or 1; null counts as no label).  ``learn_from``, a condition on
    ``doc_id``, keeps all other rows out of the training.  Columns of the two new names are replaced.
    """
    bound_batches(docs.sparkSession)
    chosen = F.lit(True) if learn_from is None else learn_from
    known = labels.filter(chosen & F.col("toxic").isNotNull())
    share = known.agg(F.avg("toxic")).first()[0] or 0.0
    model = train(docs.filter(chosen), known.filter("toxic = 1"), min(max(share, 1e-4), 0.5))
    return (docs.withColumn("score", toxicity_score(docs, model))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
