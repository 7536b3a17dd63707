"""Class-based language-model scores: exact counts, the exchange of words, and held-out likelihood."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from eventlens.llm import class_ngrams

SCHEMA = "doc_id long, text string, score string, learned int"


def table(spark, rows):
    """Rows of (doc_id, text) with extra columns whose names clash with those that the operator adds."""
    return spark.createDataFrame([(i, t, "x", 0) for i, t in rows], SCHEMA)


def made_up_languages(documents=400):
    """Short texts, each in one of three made-up languages of 40 words."""
    rng = random.Random(8)
    for number in range(documents):
        yield number, " ".join(f"{'abc'[number % 3]}{min(int(rng.expovariate(0.1)), 39)}" for _ in range(rng.randrange(1, 60)))


def test_base_scores_are_exact_and_classes_help_on_unseen_texts(spark, monkeypatch):
    monkeypatch.setattr(class_ngrams, "BLOCK_WORDS", 900)
    monkeypatch.setattr(class_ngrams, "BUCKET_ENTRIES", 300)
    rows = [*made_up_languages(), (1000, None), (1001, ""), (1001, ""), (1002, "A0 Ä0 never-seen\xa0word\n\ta1"), (None, "b1 b2")]
    got = class_ngrams.score_texts(table(spark, rows).repartition(3), F.col("doc_id") % 5 != 2, classes=8).collect()
    assert len(got) == len(rows)
    tokens = [(i, [w.decode() for w in (t or "").encode().lower().split()] + [""]) for i, t in rows]
    counts = Counter(w for i, words in tokens if i is not None and i % 5 != 2 for w in words)
    total = sum(counts.values())
    expected = Counter((i, i is not None and i % 5 != 2, len(words), sum(w in counts for w in words), total,
                        round(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words), 6))
                       for i, words in tokens)
    assert Counter((r.doc_id, r.learned, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == expected
    unseen = [r for r in got if not r.learned and r.doc_id is not None and r.doc_id < 1000]
    gain = sum(r.score - r.base_score for r in unseen) / sum(r.n_tokens for r in unseen)
    assert 0.35 < gain < 0.5  # knowing the language is worth log10(3) = 0.48 at most


def test_nothing_learned_and_nothing_to_score(spark):
    assert class_ngrams.score_texts(table(spark, [])).count() == 0
    got = class_ngrams.score_texts(table(spark, [(1, "some words")]), F.lit(False)).first()
    assert (got.n_tokens, got.n_known, got.train_tokens, got.base_score, got.score) == (3, 0, 0, 0.0, 0.0)


def test_exchange_sorts_words_by_their_neighbours():
    """Words of three made-up languages, dealt at random to seven classes, end up in classes of one language each."""
    names = {"": 0}
    text = np.array([names.setdefault(w, len(names)) for _, t in made_up_languages() for w in [*t.split(), ""]])
    classes, shared = 1 + np.random.default_rng(3).integers(0, 6, len(names)), []
    classes[0] = 0
    for _ in range(4):
        of, pairs = classes[text], np.zeros((7, 7), int)
        np.add.at(pairs, (np.append(0, of[:-1]), of), 1)
        chance = pairs / pairs.sum()
        apart = np.outer(chance.sum(axis=1), chance.sum(axis=0))
        shared.append((chance * np.log(np.where(chance > 0, chance, 1) / np.where(apart > 0, apart, 1))).sum())
        keys, n = np.unique(np.concatenate([text[:-1] * 14 + of[1:], text * 14 + 7 + np.append(0, of[:-1])]), return_counts=True)
        classes = class_ngrams.best_classes(keys // 14, keys % 14, n, np.bincount(text), classes, pairs)
        classes[0] = 0
    assert shared[0] < 0.2 and shared[-1] > 0.9 and shared == sorted(shared)
    members = {}
    for word, number in names.items():
        members.setdefault(classes[number], set()).add(word[:1])
    assert all(len(languages) == 1 for languages in members.values())


def test_the_model_is_a_distribution():
    """Lifts times shares add up to one after every class."""
    pairs = np.random.default_rng(1).integers(0, 50, (5, 5)).astype(float)
    share = np.full(5, 0.2)
    assert np.allclose((class_ngrams.class_lifts(pairs, share) * share).sum(axis=1), 1)
