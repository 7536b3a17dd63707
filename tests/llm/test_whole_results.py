"""Whole results of corpus operators against plain versions, and the pipeline over odd documents."""

import base64
import os
import random
from collections import defaultdict

import numpy as np
import tiktoken
from eventlens.llm import byte_bpe, exact_dedup, line_dedup

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "ab"[i % 2] if i % 5 else None, 0) for i, t in enumerate(texts)], DOCS)


def made_up_texts(count, seed):
    rng = random.Random(seed)
    lines = [f"  Line {n} " + "of made-up text that repeats " * (n % 3) + "\t" for n in range(25)]
    for _ in range(count):
        yield rng.choice([None, "", "\n"]) if rng.random() < 0.1 else "\n".join(
            rng.choice(lines).swapcase() if rng.random() < 0.3 else rng.choice(lines) for _ in range(rng.randrange(1, 9)))


def test_repeated_lines_equal_a_plain_count(spark):
    texts = list(made_up_texts(120, 1))
    holders, blank = defaultdict(set), " \t\n\v\f\r"

    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(blank))
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    kept = {i: "\n".join(line for line in (text or "").split("\n")
                         if len(key(line)) < 40 or len(holders[key(line)]) < 5 or max(holders[key(line)]) == i)
            for i, text in enumerate(texts)}
    got = line_dedup.drop_repeated_lines(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in got} == kept


def test_exact_copies_equal_a_plain_grouping(spark):
    texts = [text and text[:60] for text in made_up_texts(300, 2)]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    got = exact_dedup.exact_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == {i: (max(g), len(g)) for g in groups.values() for i in g}


def test_token_ids_equal_those_of_tiktoken(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    other = tiktoken.Encoding("plain", pat_str=byte_bpe.PIECE.pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = ["".join(rng.choice(["a", "the ", "é", "日", "🙂", " ", "\n", "'s", "42", "<|endoftext|>", " ", "ß."]) for _ in range(80))
             for _ in range(60)]
    got = byte_bpe.encode_documents(documents(spark, texts), offsets=True).collect()
    for row in got:
        assert np.frombuffer(row.ids, "<u4").tolist() == other.encode_ordinary(row.text)
        spans = np.frombuffer(row.offsets, "<u4").reshape(-1, 2)
        assert len(spans) == row.n_tokens and spans[0, 0] == 0 and spans[-1, 1] == len(row.text)
