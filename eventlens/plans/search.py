"""Search jobs over the library catalogue: tokens, postings, queries, ranked hits, export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventlens.functions.text import STOP_WORDS
from eventlens.operators import search as ops
from eventlens.session import use_utc, work_path
from eventlens.sources.tables import read_table

# Default query arguments of the registered search jobs.
DEFAULT_QUERY = "Essential data stream"
DEFAULT_TOP_QUERIES = (
    (1, "essential data"), (2, "stream backup index"), (3, "Ångström résumé"),
    (4, "the of and"), (5, "Event-Not cluster"), (6, "journal"),
)
DEFAULT_TYPED_QUERY = "+essential data^2 body:stream body:backup^0.5 -category:Science"
DEFAULT_MUST = (("title", "essential"),)
DEFAULT_SHOULD = (("body", "stream"), ("body", "backup"))
DEFAULT_MUST_NOT = (("category", "Science"),)


def _docs(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "library_docs")


def _index(spark: SparkSession, data_dir: str, index_path: str | None = None) -> tuple[DataFrame, DataFrame, int]:
    """Catalogue, postings and document count.  Postings are read from a stored index
    (as written by ``build_postings``) when ``index_path`` is given, else built from the
    catalogue in the same plan."""
    docs = _docs(spark, data_dir)
    if index_path:
        postings = spark.read.parquet(index_path).select("field", "term", "doc_id", "tf", "positions", "field_len")
    else:
        postings = ops.build_postings(docs)
    return docs, postings, docs.count()


def _terms(spark: SparkSession, index_path: str | None) -> DataFrame | None:
    """The term dictionary stored with an index, or None when postings are built in the plan."""
    return spark.read.parquet(f"{index_path}/{ops.TERMS_FOLDER}") if index_path else None


def tokenize_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indexed tokens of the title and body of every catalogue document."""
    return ops.tokenize_documents(_docs(spark, data_dir)).select("doc_id", "field", "position", "term")


def build_postings(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Whole indexing job: write the postings table and return it as read back."""
    target = output_path or work_path(spark, "postings")
    ops.write_postings(ops.build_postings(_docs(spark, data_dir)), target)
    return spark.read.parquet(target).select("field", "term", "doc_id", "tf", "positions", "field_len")


def search_terms(spark: SparkSession, data_dir: str, text: str = DEFAULT_QUERY, field: str = "title",
                 index_path: str | None = None) -> DataFrame:
    """Documents matching any word of the query in ``field``, ranked by TF-IDF."""
    _, postings, n = _index(spark, data_dir, index_path)
    return ops.search_terms(spark, postings, n, text, field, _terms(spark, index_path)).select(
        "doc_id", "score", "rank")


def search_boolean(spark: SparkSession, data_dir: str, must=DEFAULT_MUST, should=DEFAULT_SHOULD,
                   must_not=DEFAULT_MUST_NOT, index_path: str | None = None) -> DataFrame:
    """Documents with all required, no excluded and (without requirements) some optional clauses."""
    _, postings, n = _index(spark, data_dir, index_path)
    terms = _terms(spark, index_path)
    return ops.search_boolean(spark, postings, n, must, should, must_not, terms).select("doc_id", "score", "rank")


def search_query_string(spark: SparkSession, data_dir: str, query: str = DEFAULT_TYPED_QUERY, field: str = "title",
                        k: int = 10, index_path: str | None = None) -> DataFrame:
    """Whole search program: the ``k`` best documents for a query typed as one line."""
    docs, postings, n = _index(spark, data_dir, index_path)
    clauses = ops.parse_query(spark, query, field)
    return ops.best_hits(ops.match_clauses(postings, clauses, n, _terms(spark, index_path)), docs, k)


def search_phrase(spark: SparkSession, data_dir: str, field: str = "body", words: str = "essential data",
                  slop: int = 0, index_path: str | None = None) -> DataFrame:
    """Documents with the words in order, within ``slop`` extra positions."""
    _, postings, _n = _index(spark, data_dir, index_path)
    return ops.search_phrase(spark, postings, field, words, slop)


def search_prefix(spark: SparkSession, data_dir: str, field: str = "title", prefix: str = "Ess",
                  index_path: str | None = None) -> DataFrame:
    """Documents holding a term of ``field`` that starts with ``prefix``."""
    _, postings, _n = _index(spark, data_dir, index_path)
    return ops.search_prefix(postings, field, prefix)


def search_wildcard(spark: SparkSession, data_dir: str, field: str = "title", pattern: str = "da?a*",
                    index_path: str | None = None) -> DataFrame:
    """Documents holding a term of ``field`` that matches a ``?``/``*`` pattern."""
    _, postings, _n = _index(spark, data_dir, index_path)
    return ops.search_wildcard(postings, field, pattern)


def search_regex(spark: SparkSession, data_dir: str, field: str = "title", pattern: str = "str[a-z]+m",
                 index_path: str | None = None) -> DataFrame:
    """Documents holding a term of ``field`` that a regular expression matches as a whole."""
    _, postings, _n = _index(spark, data_dir, index_path)
    return ops.search_regex(postings, field, pattern)


def search_fuzzy(spark: SparkSession, data_dir: str, field: str = "title", word: str = "strem",
                 max_edits: int = 2, index_path: str | None = None) -> DataFrame:
    """Documents holding a term within ``max_edits`` edits of ``word``."""
    _, postings, _n = _index(spark, data_dir, index_path)
    return ops.search_fuzzy(postings, field, word, max_edits)


def search_term_range(spark: SparkSession, data_dir: str, field: str = "title", lower: str | None = "data",
                      upper: str | None = "event", include_lower: bool = True,
                      include_upper: bool = True, index_path: str | None = None) -> DataFrame:
    """Documents holding a term between two bounds in text order."""
    _, postings, _n = _index(spark, data_dir, index_path)
    return ops.search_term_range(postings, field, lower, upper, include_lower, include_upper)


def search_keyword(spark: SparkSession, data_dir: str, field: str = "category", value: str = "Science",
                   index_path: str | None = None) -> DataFrame:
    """Documents whose keyword field equals ``value`` exactly."""
    _, postings, _n = _index(spark, data_dir, index_path)
    return ops.search_keyword(postings, field, value)


def page_hits(spark: SparkSession, data_dir: str, text: str = DEFAULT_QUERY, field: str = "title",
              start: int = 0, rows: int = 10, index_path: str | None = None) -> DataFrame:
    """One page of ranked hits with the total number of matches."""
    _, postings, n = _index(spark, data_dir, index_path)
    words = sorted({t for _, t in ops.analyze(spark, text)})
    scored = ops.score_clauses(postings, [(field, t) for t in words], n, _terms(spark, index_path)).select(
        "doc_id", "score")
    return ops.page_hits(ops.rank_by_score(scored, total_name="total"), start, rows)


def fetch_hits(spark: SparkSession, data_dir: str, text: str = DEFAULT_QUERY, field: str = "title",
               index_path: str | None = None) -> DataFrame:
    """Ranked hits of a query with their stored title, isbn and category."""
    docs, postings, n = _index(spark, data_dir, index_path)
    return ops.fetch_hits(ops.search_terms(spark, postings, n, text, field, _terms(spark, index_path)), docs)


def search_top_hits(spark: SparkSession, data_dir: str, queries=DEFAULT_TOP_QUERIES, field: str = "title",
                    k: int = 10, index_path: str | None = None) -> DataFrame:
    """Whole search job: the ``k`` best documents of each query in a table of queries."""
    docs, postings, n = _index(spark, data_dir, index_path)
    schema = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("text", T.StringType())])
    qdf = spark.createDataFrame([(int(i), t) for i, t in queries], schema)
    return ops.top_hits(postings, docs, n, qdf, field, k, _terms(spark, index_path))


def export_documents(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Store every document as an object with JSON content and title metadata; return the objects."""
    target = output_path or work_path(spark, "objects")
    ops.export_documents(_docs(spark, data_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


_STOPS = ", ".join(f"'{w}'" for w in STOP_WORDS)

# DuckDB statement of indexed tokens (title and body), positions counted before stop words go.
TOKENS_SQL = rf"""
WITH f AS (
  SELECT doc_id, 'title' AS field, regexp_extract_all(lower(title), '[\p{{L}}\p{{Nd}}]+') AS toks
  FROM library_docs WHERE title IS NOT NULL
  UNION ALL
  SELECT doc_id, 'body', regexp_extract_all(lower(body), '[\p{{L}}\p{{Nd}}]+') FROM library_docs WHERE body IS NOT NULL),
t AS (SELECT doc_id, field, (i - 1)::INT AS position, toks[i] AS term,
             len(list_filter(toks, lambda x: x NOT IN ({_STOPS})))::INT AS field_len
      FROM f, LATERAL range(1, len(toks) + 1) r(i))
SELECT * FROM t WHERE term NOT IN ({_STOPS})
"""

TOKENIZE_DOCS_SQL = f"SELECT doc_id, field, position, term FROM ({TOKENS_SQL})"

POSTINGS_SQL = f"""
SELECT field, term, doc_id, count(*)::INT AS tf, list(position ORDER BY position) AS positions,
       min(field_len)::INT AS field_len
FROM ({TOKENS_SQL}) GROUP BY field, term, doc_id
UNION ALL SELECT 'isbn', isbn, doc_id, 1, [0], 1 FROM library_docs WHERE isbn IS NOT NULL
UNION ALL SELECT 'category', category, doc_id, 1, [0], 1 FROM library_docs WHERE category IS NOT NULL
UNION ALL SELECT 'lang', lang, doc_id, 1, [0], 1 FROM library_docs WHERE lang IS NOT NULL
"""

BUILD_POSTINGS_SQL = POSTINGS_SQL


def _scored_sql(terms: list[str], field: str) -> str:
    vals = ", ".join(f"('{t}')" for t in terms)
    return f"""
WITH p AS ({POSTINGS_SQL}), q(term) AS (VALUES {vals}),
n AS (SELECT count(*) AS n FROM library_docs),
st AS (SELECT q.term, 1 + ln((SELECT n FROM n) / (count(p.doc_id) + 1)) AS idf
       FROM q LEFT JOIN p ON p.term = q.term AND p.field = '{field}' GROUP BY q.term),
qn AS (SELECT 1 / sqrt(sum(idf * idf)) AS qn, count(*) AS nq FROM st),
d AS (SELECT p.doc_id, sum(sqrt(p.tf) * st.idf * st.idf / sqrt(p.field_len)) AS s, count(*) AS m
      FROM p JOIN st ON p.term = st.term WHERE p.field = '{field}' GROUP BY p.doc_id)
SELECT doc_id, round(m / (SELECT nq FROM qn) * (SELECT qn FROM qn) * s, 10) AS score FROM d
"""


SEARCH_TERMS_SQL = f"""
SELECT doc_id, score, row_number() OVER (ORDER BY score DESC, doc_id)::INT AS rank
FROM ({_scored_sql(['data', 'essential', 'stream'], 'title')})
"""

PAGE_HITS_SQL = f"""
WITH r AS (SELECT doc_id, score, row_number() OVER (ORDER BY score DESC, doc_id)::INT AS rank,
                  count(*) OVER ()::BIGINT AS total
           FROM ({_scored_sql(['data', 'essential', 'stream'], 'title')}))
SELECT rank, doc_id, score, total FROM r WHERE rank <= 10
"""

FETCH_HITS_SQL = f"""
WITH r AS (SELECT doc_id, score, row_number() OVER (ORDER BY score DESC, doc_id)::INT AS rank
           FROM ({_scored_sql(['data', 'essential', 'stream'], 'title')}))
SELECT r.rank, r.doc_id, r.score, d.title, d.isbn, d.category FROM r JOIN library_docs d USING (doc_id)
"""

SEARCH_BOOLEAN_SQL = f"""
WITH p AS ({POSTINGS_SQL}),
c(kind, field, term) AS (VALUES ('must', 'title', 'essential'), ('should', 'body', 'stream'),
                                ('should', 'body', 'backup')),
n AS (SELECT count(*) AS n FROM library_docs),
st AS (SELECT c.field, c.term, 1 + ln((SELECT n FROM n) / (count(p.doc_id) + 1)) AS idf
       FROM c LEFT JOIN p ON p.term = c.term AND p.field = c.field GROUP BY c.field, c.term),
qn AS (SELECT 1 / sqrt(sum(idf * idf)) AS qn, count(*) AS nq FROM st),
d AS (SELECT p.doc_id, sum(sqrt(p.tf) * st.idf * st.idf / sqrt(p.field_len)) AS s, count(*) AS m
      FROM p JOIN st ON p.term = st.term AND p.field = st.field GROUP BY p.doc_id),
ok AS (SELECT doc_id FROM p WHERE field = 'title' AND term = 'essential'
       EXCEPT SELECT doc_id FROM p WHERE field = 'category' AND term = 'Science'),
sc AS (SELECT doc_id, round(m / (SELECT nq FROM qn) * (SELECT qn FROM qn) * s, 10) AS score
       FROM d WHERE doc_id IN (SELECT doc_id FROM ok))
SELECT doc_id, score, row_number() OVER (ORDER BY score DESC, doc_id)::INT AS rank FROM sc
"""

SEARCH_PHRASE_SQL = f"""
WITH t AS ({TOKENS_SQL}),
a AS (SELECT doc_id, position FROM t WHERE field = 'body' AND term = 'essential'),
b AS (SELECT doc_id, position FROM t WHERE field = 'body' AND term = 'data'),
m AS (SELECT a.doc_id, count(DISTINCT a.position)::INT AS freq FROM a JOIN b ON a.doc_id = b.doc_id
      AND b.position - a.position >= 1 AND (b.position - a.position) - 1 <= 0 GROUP BY a.doc_id)
SELECT doc_id, freq, row_number() OVER (ORDER BY freq DESC, doc_id)::INT AS rank FROM m
"""


def _constant_sql(cond: str, field: str) -> str:
    return f"""
WITH p AS ({POSTINGS_SQL}),
h AS (SELECT doc_id, count(*)::INT AS matched_terms FROM p WHERE field = '{field}' AND {cond} GROUP BY doc_id)
SELECT doc_id, matched_terms, 1.0::DOUBLE AS score, row_number() OVER (ORDER BY doc_id)::INT AS rank FROM h
"""


SEARCH_PREFIX_SQL = _constant_sql("starts_with(term, 'ess')", "title")
SEARCH_WILDCARD_SQL = _constant_sql("term LIKE 'da_a%'", "title")
SEARCH_REGEX_SQL = _constant_sql("regexp_full_match(term, 'str[a-z]+m')", "title")
SEARCH_TERM_RANGE_SQL = _constant_sql("term >= 'data' AND term <= 'event'", "title")

SEARCH_FUZZY_SQL = f"""
WITH p AS ({POSTINGS_SQL}),
h AS (SELECT doc_id, min(levenshtein(term, 'strem'))::INT AS min_distance FROM p
      WHERE field = 'title' AND levenshtein(term, 'strem') <= 2 GROUP BY doc_id)
SELECT doc_id, min_distance, 1.0::DOUBLE AS score,
       row_number() OVER (ORDER BY min_distance, doc_id)::INT AS rank FROM h
"""

SEARCH_KEYWORD_SQL = """
SELECT doc_id, 1.0::DOUBLE AS score, row_number() OVER (ORDER BY doc_id)::INT AS rank
FROM library_docs WHERE category = 'Science'
"""
