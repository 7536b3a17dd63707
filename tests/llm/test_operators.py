"""Each operator against a plain computation, on small made-up rows that include odd ones."""

import hashlib
import math
import random
import re

import numpy as np
import pytest

from eventlens.llm import (byte_bpe, exact_dedup, line_dedup, mixing, near_dedup, neighbours, pii, sharding,
                           substring_dedup, toxicity)

SCHEMA = "doc_id long, text string, source string, size long, n_dropped string, found string"
LINE = "This made-up line is long enough to count as repeated."


def docs_df(spark, rows):
    """Rows of (doc_id, text, source) with extra columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, s, -1, "x", "y") for i, t, s in rows], SCHEMA)


def words(count, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10_000)}" for _ in range(count)]


ODD = [(1, None, "a"), (2, "", None), (3, "one", "a"), (3, "one", "a"), (None, "no id", "b"), (4, "x " * 30_000, "b")]


def test_odd_rows_and_empty_tables_pass_through_every_operator(spark):
    labels = spark.createDataFrame([(3, 1), (4, 0), (2, None)], "doc_id long, toxic int")
    jobs = [line_dedup.drop_repeated_lines, exact_dedup.exact_duplicates, near_dedup.near_duplicates, mixing.mix_sources,
            sharding.shard_documents, substring_dedup.drop_repeated_passages, pii.personal_data_report,
            byte_bpe.encode_documents, lambda docs: toxicity.score_documents(docs, labels)]
    for job in jobs:
        assert job(docs_df(spark, ODD)).count() == len(ODD), job
        assert job(docs_df(spark, [])).count() == 0, job


def test_repeated_lines_stay_in_the_last_document_only(spark):
    rows = [(i, f"own {i}\n  {LINE.upper() if i % 2 else LINE}\t\nshort", "a") for i in range(1, 7)]
    rows += [(9, f"{LINE}\n{LINE}", "a")]
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs_df(spark, rows)).collect()}
    assert got[1].text == "own 1\nshort" and (got[1].n_lines, got[1].n_dropped) == (3, 1)
    assert got[9].text == f"{LINE}\n{LINE}"
    few = line_dedup.drop_repeated_lines(docs_df(spark, rows[:4]))
    assert few.agg({"n_dropped": "sum"}).first()[0] == 0


def test_block_names_separate_texts_that_share_most_blocks(spark):
    texts = ["abcdefgh" * 5, "abcdefgh" * 5, "abcdefgh" * 4 + "abcdefgx", "é" * 20, "é" * 20, "abcdefgh" * 4, None, ""]
    got = exact_dedup.exact_duplicates(docs_df(spark, [(i, t, "a") for i, t in enumerate(texts)]), block_bytes=8)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got.collect()} == {
        0: (1, 2, False), 1: (1, 2, True), 2: (2, 1, True), 3: (4, 2, False), 4: (4, 2, True), 5: (5, 1, True),
        6: (7, 2, False), 7: (7, 2, True)}


def test_near_duplicates_equal_all_pairs(spark):
    rng, rows = random.Random(5), []
    for group in range(12):
        base = words(60, group)
        for copy in range(8):
            text = list(base)
            for _ in range(copy // 2):
                text[rng.randrange(60)] = f"new{rng.randrange(999)}"
            rows.append((len(rows), " ".join(text), "a"))
    sets = {i: set(zip(*[t.split()[k:] for k in range(2)])) for i, t, _ in rows}
    lowest = {i: i for i in sets}
    for _ in rows:  # spread the smallest id over links until nothing can change
        for i in sets:
            for j in range(i // 8 * 8, i // 8 * 8 + 8):
                if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    lowest[i] = min(lowest[i], lowest[j])
    got = near_dedup.near_duplicates(docs_df(spark, rows), words=2).collect()
    assert {r.doc_id: r.component_id for r in got} == lowest
    assert near_dedup.drop_near_duplicates(docs_df(spark, rows), words=2).count() == len(set(lowest.values()))


def test_pairs_are_found_in_a_large_family_of_texts_that_are_hardly_similar(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_NODES", 700)
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 50_000)
    rng, texts = random.Random(7), []
    for number in range(2_400):  # made-up edits of one text; each second one edits the text before it further
        text = list(texts[-1]) if number % 2 else [f"w{i}" for i in range(100)]
        for place in rng.sample(range(100), 8 if number % 2 else 11):
            text[place] = f"new{rng.randrange(2_000)}"
        texts.append(text)
    sets = np.zeros((len(texts), 2_100), np.float32)
    for row, text in zip(sets, texts):
        row[[int(word[3:]) + 100 if word.startswith("new") else int(word[1:]) for word in text]] = 1
    both, sizes = sets @ sets.T, sets.sum(axis=1)
    similar = 100 * both >= 80 * (sizes[:, None] + sizes - both)
    lowest = np.arange(len(texts))
    while (lower := np.where(similar, lowest, len(texts)).min(axis=1)).tolist() != lowest.tolist():
        lowest = lower
    assert 1_000 < len(set(lowest.tolist())) < 1_400
    rows = [(i, " ".join(text), "a") for i, text in enumerate(texts)]
    got = near_dedup.near_duplicates(docs_df(spark, rows), words=1).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(lowest.tolist()))


def test_mix_meets_targets_to_the_word_and_repeats(spark):
    rows = [(i, " ".join(words(1 + i % 40, i)), [None, "a", "b", "c"][i % 4]) for i in range(400)]
    mixed = mixing.mix_sources(docs_df(spark, rows)).toPandas()
    total = mixed["size"].sum()
    by_source = mixed.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(by_source.taken - by_source.target) <= 0.5).all()
    assert math.isclose(by_source.target.sum(), 1.5 * total) and (mixed.taken <= 2 * mixed["size"]).all()
    drawn = mixing.draw_mix(docs_df(spark, rows)).toPandas()
    assert sum(len(t.split()) for t in drawn.text) == mixed.taken.sum()
    again = mixing.mix_sources(docs_df(spark, rows[::-1]).repartition(7)).toPandas()
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(mixed.doc_id, mixed.taken))


def test_one_more_shard_takes_documents_only_into_itself(spark):
    got = sharding.shard_documents(docs_df(spark, [(i, "x", "a") for i in range(3000)])).toPandas()
    moved = got[got.shard != got.grown_shard]
    assert set(moved.grown_shard) == {8} and 200 < len(moved) < 480
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard))) and 280 < len(shard) < 480


def test_passages_equal_a_search_of_all_windows(spark):
    shared, rows = words(20, 1), []
    for i in range(30):
        rows.append((i, " ".join(words(15, 100 + i) + (shared[:13 + i % 8] if i % 3 else shared[:12]) + words(9, 200 + i)), "a"))
    rows += [(30, rows[0][1], "a"), (31, " ".join(shared * 3), "a")]
    seen, expected = {}, {}
    for i, text, _ in rows:
        all_words, gone = text.split(), set()
        for at in range(len(all_words) - 12):
            if seen.setdefault(tuple(all_words[at:at + 13]), i) < i:
                gone.update(range(at, at + 13))
        expected[i] = " ".join(w for at, w in enumerate(all_words) if at not in gone)
    got = substring_dedup.drop_repeated_passages(docs_df(spark, rows).repartition(5))
    assert {r.doc_id: r.text for r in got.collect()} == expected


# Personal data below is made up: reserved example domains, test card and account numbers.
@pytest.mark.parametrize("text, expected", [
    ("é write to ann@example.org, or a@b.c_d@e.f", ["email:11:26", "email:31:36", "email:36:42"]),
    ("hosts 10.0.0.255 and 10.0.0.256, 1.2.3.4.5.6.7.8", ["ip:6:16", "ip:33:40", "ip:41:48"]),
    ("card 4111 1111 1111 1111 not 4111 1111 1111 1112", ["card:5:24"]),
    ("call +44 (20) 7946-0958 or +1 23", ["phone:5:23"]),
    ("account GB82 WEST 1234 5698 7654 32.", ["iban:8:35"]),
    ("account GB83 WEST 1234 5698 7654 32.", []),
    ("phone 555-010-0199", ["local_phone:6:18"]), ("part 555-010-0199", []), ("", [])])
def test_personal_data_spans(spark, text, expected):
    row = pii.personal_data_report(docs_df(spark, [(1, text, "a")])).first()
    assert [s for s in row.spans.split(",") if s] == expected
    base = ",".join(s for s in expected if re.match("email|ip|card|phone", s))
    assert row.base_sha256 == hashlib.sha256(base.encode()).hexdigest()


def test_tokens_decode_to_the_same_bytes_and_know_their_characters(spark):
    texts = ["Plain words, it's 42.", "  blanks \n\n", "日本語 🙂 é", "<|endoftext|>", "", None]
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs_df(spark, [(i, t, "a") for i, t in enumerate(texts)])))
    assert {r.doc_id: bytes(r.decoded).decode() for r in decoded.collect()} == {i: t or "" for i, t in enumerate(texts)}
    bpe = byte_bpe.ByteBpe(byte_bpe.read_vocabulary())
    ids = bpe.encode("a 𐍈b")
    starts, ends = bpe.offsets("a 𐍈b", ids)
    assert starts[0] == 0 and ends[-1] == 4 and len(starts) == len(ids) // 4 > 4
    assert all(a < b for a, b in zip(starts, ends))


def test_the_order_of_rows_does_not_change_what_is_learned(spark):
    rows = [(i, " ".join(words(40, i) + ["vilewordish"] * (i % 7 == 0)), "a") for i in range(300)]  # stands for an insult
    docs, toxic_ids = docs_df(spark, rows), spark.createDataFrame([(i,) for i in range(0, 300, 7)], "doc_id long")
    first, second = (toxicity.train(docs.repartition(parts), toxic_ids, 0.1) for parts in (2, 7))
    assert first[0].keys() == second[0].keys() and first[0]
    for feature, weight in first[0].items():
        assert abs(weight - second[0][feature]) < 1e-15


def test_toxic_words_are_learned_without_clean_labels(spark):
    rng, rows = random.Random(3), []
    for i in range(600):
        text = words(40, i) + (["vilewordish"] if i % 6 == 0 else [])  # stands for an insult
        rng.shuffle(text)
        rows.append((i, " ".join(text), "a"))
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(0, 400)], "doc_id long, toxic int")
    got = toxicity.score_documents(docs_df(spark, rows), labels).toPandas()
    held_out = got[got.doc_id >= 400]
    assert ((held_out.predicted == 1) == (held_out.doc_id % 6 == 0)).mean() > 0.97


def test_neighbours_equal_brute_force_and_bad_vectors_take_no_part(spark):
    rng = random.Random(2)
    vectors = {i: [float(rng.randrange(6)) + 1 for _ in range(4)] for i in range(300)}
    rows = [*vectors.items(), (900, None), (1000, [0.0] * 4), (1100, [1.0, float("nan"), 1.0, 1.0]), (1200, [1.0, None, 1.0, 1.0]), (None, [1.0] * 4)]
    got = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 100 = 0").collect()
    for query in (0, 100, 200):
        best = sorted((math.dist(vectors[query], v), i) for i, v in vectors.items() if i != query)[:10]
        found = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == query)
        assert [(i, round(d, 9)) for d, i in best] == [(i, round(d, 9)) for _, i, d in found]
    assert {r.query_id for r in got} == {0, 100, 200}


def test_neighbours_found_by_searching_a_part_of_the_forest(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 7)  # leaves and their queries are split over several groups
    vectors = np.random.default_rng(9).normal(size=(2_000, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1, vectors[1].tolist())] * 3
    table = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], "vec_id long, embedding array<double>, rank int, leaf string")
    got = neighbours.nearest(table, "vec_id % 100 = 0").toPandas()
    found = 0
    for query, hits in got.groupby("query_id"):
        far = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        assert np.allclose(hits.score, far[hits.vec_id]) and list(hits["rank"]) == list(range(1, 11))
        found += len(set(np.argsort(far)[1:11]) & set(hits.vec_id))
    assert found >= 0.9 * 200
    assert neighbours.nearest(table.limit(0), "true").count() == 0


def test_an_insult_is_learned_from_very_long_texts(spark):
    rng, rows = random.Random(4), []
    for i in range(120):
        text = words(3_000, i) + [f"{a}{i}{b}" for a in "pqrst" for b in "uvwxyz" * 20]
        text += ["vilewordish"] if i % 3 == 0 else []  # stands for an insult
        rng.shuffle(text)
        rows.append((i, " ".join(text), "a"))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(80)], "doc_id long, toxic int")
    got = toxicity.score_documents(docs_df(spark, rows), labels).filter("doc_id >= 80").toPandas()
    assert (got[got.doc_id % 3 == 0].score.min() > got[got.doc_id % 3 != 0].score.max())
