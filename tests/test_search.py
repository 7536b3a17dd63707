import math
import os

from eventlens.operators import search as ops
from eventlens.plans import search as jobs

BOOKS = [(0, "Herons in Winter", "700100101"), (1, "Herons for Painters", "70010022K"),
      (2, "Mending Harbours", "70010033B"), (3, "The Map of Tidal Rivers", "7001044Y")]


def docs_df(spark):
    rows = [(i, t, isbn, "Computing", "en", None) for i, t, isbn in BOOKS]
    return spark.createDataFrame(rows, "doc_id long, title string, isbn string, category string, lang string, body string")


def index(spark):
    docs = docs_df(spark)
    return docs, ops.build_postings(docs), docs.count()


def test_tokens_with_positions(spark):
    toks = ops.tokenize_documents(docs_df(spark), fields=("title",)).collect()
    by_doc = {}
    for t in toks:
        by_doc.setdefault(t.doc_id, []).append((t.position, t.term))
    assert sorted(by_doc[0]) == [(0, "herons"), (2, "winter")]
    assert sorted(by_doc[3]) == [(1, "map"), (3, "tidal"), (4, "rivers")]


def test_term_query_scores(spark):
    _, postings, n = index(spark)
    got = ops.search_terms(spark, postings, n, "herons").orderBy("rank").collect()
    expected = (1 + math.log(4 / 3)) / math.sqrt(2)
    assert [r.doc_id for r in got] == [0, 1]
    assert all(abs(r.score - expected) < 1e-6 for r in got)
    assert ops.search_terms(spark, postings, n, "the").count() == 0


def test_boolean_phrase_prefix_keyword(spark):
    _, postings, n = index(spark)
    b = ops.search_boolean(spark, postings, n, must=[("title", "herons")], must_not=[("title", "painters")])
    assert [r.doc_id for r in b.collect()] == [0]
    assert ops.search_boolean(spark, postings, n, must_not=[("title", "herons")]).count() == 0
    assert [r.doc_id for r in ops.search_phrase(spark, postings, "title", "tidal rivers").collect()] == [3]
    assert ops.search_phrase(spark, postings, "title", "map tidal", slop=0).count() == 0
    assert [r.doc_id for r in ops.search_phrase(spark, postings, "title", "map tidal", slop=1).collect()] == [3]
    assert [r.doc_id for r in ops.search_prefix(postings, "title", "harb").collect()] == [2]
    assert [r.doc_id for r in ops.search_keyword(postings, "isbn", "70010022K").collect()] == [1]
    assert ops.search_keyword(postings, "isbn", "70010022k").count() == 0


def test_patterns(spark):
    _, postings, _n = index(spark)
    assert [r.doc_id for r in ops.search_wildcard(postings, "title", "h?ro*s").collect()] == [0, 1]
    fuzzy = {r.doc_id: r.min_distance for r in ops.search_fuzzy(postings, "title", "herins", 1).collect()}
    assert fuzzy == {0: 1, 1: 1}
    rng = sorted(r.doc_id for r in ops.search_term_range(postings, "title", "m", "n").collect())
    assert rng == [2, 3]
    # The expression must cover the whole term: "her" alone matches nothing.
    assert [r.doc_id for r in ops.search_regex(postings, "title", "HER[a-z]+").collect()] == [0, 1]
    assert ops.search_regex(postings, "title", "her").count() == 0


def test_top_hits_per_query(spark):
    docs, postings, n = index(spark)
    queries = spark.createDataFrame([(1, "herons"), (2, "tidal harbours"), (3, "the")], "query_id long, text string")
    out = ops.top_hits(postings, docs, n, queries, k=1).collect()
    assert sorted((r.query_id, r.rank, r.doc_id) for r in out) == [(1, 1, 0), (2, 1, 2)]
    single = ops.search_terms(spark, postings, n, "herons").orderBy("rank").collect()[0]
    assert abs([r for r in out if r.query_id == 1][0].score - single.score) < 1e-9


def test_export_round_trip(spark):
    import json
    objs = ops.export_documents(docs_df(spark)).collect()
    doc = json.loads([o for o in objs if o.object_key == "3"][0].content)
    assert doc["title"] == "The Map of Tidal Rivers" and doc["body"] is None and "body" in doc


def test_queries_on_a_stored_index_equal_queries_on_the_catalogue(spark, data_root, work):
    small = os.path.join(data_root, "sf0.001")
    index = os.path.join(work, "index")
    jobs.build_postings(spark, small, output_path=index)
    assert spark.read.parquet(os.path.join(index, "_terms")).count() > 0
    for job in (jobs.search_terms, jobs.search_boolean, jobs.page_hits, jobs.search_phrase, jobs.search_top_hits):
        fresh = sorted(map(tuple, job(spark, small).collect()))
        stored = sorted(map(tuple, job(spark, small, index_path=index).collect()))
        assert stored == fresh and fresh


def test_top_hits_equal_the_best_of_each_single_query(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    top = {}
    for r in jobs.search_top_hits(spark, small, k=10).collect():
        top.setdefault(r.query_id, []).append((r.rank, r.doc_id, round(r.score, 9)))
    for query_id, text in jobs.DEFAULT_TOP_QUERIES:
        single = jobs.search_terms(spark, small, text=text).filter("rank <= 10").collect()
        want = sorted((r.rank, r.doc_id, round(r.score, 9)) for r in single)
        assert sorted(top.get(query_id, [])) == want
    assert top
