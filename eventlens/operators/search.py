"""Full-text search over a postings table: tokenising, indexing, scoring and ranking.

Documents are indexed into a postings table with one row per ``(field, term, doc_id)``
holding the term frequency, its positions and the field length.  Text fields are
tokenised (runs of Unicode letters and digits, lower-cased, English stop words dropped
after positions are given); keyword fields are one exact term each.  Queries take
structured arguments - terms, boolean clauses, phrases, patterns - or one typed line (``parse_query``).

Ranking uses the classic vector-space similarity with N documents and df(t) holding t::

    idf(t)     = 1 + ln(N / (df(t) + 1))
    score(d)   = coord * query_norm * sum over matched t of sqrt(tf) * idf(t)^2 / sqrt(field_len)
    coord      = matched clauses / query clauses
    query_norm = 1 / sqrt(sum over query clauses of idf(t)^2)
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.sequence import number_rows
from eventlens.functions.text import STOP_WORDS, indexed_token_count, is_stop_word, raw_tokens

TEXT_FIELDS = ("title", "body")
KEYWORD_FIELDS = ("isbn", "category", "lang")
DOC_BLOCK = 1 << 16
SCORE_DIGITS = 10
# Steps per unit of log(1 + score) when ranks are counted over groups of scores.
SCORE_STEPS = 1024
# Folder of the term dictionary inside a stored postings table.
TERMS_FOLDER = "_terms"
_STOP = frozenset(STOP_WORDS)


def tokenize_documents(docs: DataFrame, fields: Sequence[str] = TEXT_FIELDS,
                       id_col: str = "doc_id") -> DataFrame:
    """``doc_id, field, position, term`` for each indexed token of the text fields.

    Positions count every token of a field from 0, stop words included, so dropped stop
    words leave gaps that phrase queries respect.
    """
    parts = []
    for field in fields:
        parts.append(docs.select(
            F.col(id_col).alias("doc_id"), F.lit(field).alias("field"),
            F.posexplode(raw_tokens(F.col(field))).alias("position", "term")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.filter(~is_stop_word(F.col("term")))
            .withColumn("position", F.col("position").cast("int")))


def build_postings(docs: DataFrame, text_fields: Sequence[str] = TEXT_FIELDS,
                   keyword_fields: Sequence[str] = KEYWORD_FIELDS, id_col: str = "doc_id") -> DataFrame:
    """The postings table: ``field, term, doc_id, tf, positions, field_len``.

    The field length is computed per document before tokens are exploded, so no join is
    needed; grouping is on ``(field, term, doc_id)``, so a common term spreads over tasks.
    """
    parts = []
    for field in text_fields:
        toks = raw_tokens(F.col(field))
        # The field length is a column of the document row, computed before the explode:
        # an expression beside a generator in one select would run once per token.
        staged = docs.select(F.col(id_col).alias("doc_id"), F.lit(field).alias("field"),
                             toks.alias("_toks")).withColumn("field_len", indexed_token_count(F.col("_toks")))
        exploded = (staged.select("doc_id", "field", "field_len", F.posexplode("_toks").alias("position", "term"))
                    .filter(~is_stop_word(F.col("term"))))
        parts.append(exploded.groupBy("field", "term", "doc_id", "field_len").agg(
            F.count(F.lit(1)).cast("int").alias("tf"),
            F.sort_array(F.collect_list(F.col("position").cast("int"))).alias("positions")))
    for field in keyword_fields:
        parts.append(docs.filter(F.col(field).isNotNull()).select(
            F.lit(field).alias("field"), F.col(field).alias("term"), F.col(id_col).alias("doc_id"),
            F.lit(1).alias("field_len"), F.lit(1).alias("tf"), F.array(F.lit(0)).alias("positions")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("field", "term", "doc_id", "tf", "positions", F.col("field_len").cast("int"))


def write_postings(postings: DataFrame, path: str) -> None:
    """Store postings partitioned by field and sorted by term, so term filters skip row groups.

    Rows are range-partitioned on ``(field, term, doc_id)``: the files come out in term
    order, and a very common term is split over several tasks by document instead of
    landing whole in one.  The term dictionary is stored in the ``_terms`` folder inside
    (a folder Spark skips when it reads the postings).
    """
    (postings.repartitionByRange("field", "term", "doc_id").sortWithinPartitions("field", "term", "doc_id")
     .write.mode("overwrite").partitionBy("field").parquet(path))
    stored = postings.sparkSession.read.parquet(path)
    (term_stats(stored).repartitionByRange("field", "term").sortWithinPartitions("field", "term")
     .write.mode("overwrite").partitionBy("field").parquet(f"{path}/{TERMS_FOLDER}"))


def term_stats(postings: DataFrame) -> DataFrame:
    """The term dictionary: ``field, term, df``, the number of documents holding each term.

    Stored beside a written postings table, it gives a query its document frequencies
    from a small table instead of a pass over the matching postings.
    """
    return postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))


def analyze(spark: SparkSession, text: str | None) -> list[tuple[int, str]]:
    """Tokens of a query text as ``(position, term)``, with the same rules as documents.

    Only the query's own few tokens reach the driver.
    """
    if text is None:
        return []
    row = spark.range(1).select(F.posexplode(raw_tokens(F.lit(text))).alias("p", "t")).collect()
    return [(r["p"], r["t"]) for r in row if r["t"] not in _STOP]


def analyze_clause(spark: SparkSession, field: str, term: str) -> list[str]:
    """A clause term as matched: tokenised for a text field, as is for a keyword field."""
    if field in KEYWORD_FIELDS:
        return [term]
    return [t for _, t in analyze(spark, term)]


def _clause_filter(clauses: Sequence[tuple[str, str]]) -> Column:
    by_field: dict[str, set[str]] = {}
    for field, term in clauses:
        by_field.setdefault(field, set()).add(term)
    cond = F.lit(False)
    for field, terms in sorted(by_field.items()):
        cond = cond | ((F.col("field") == field) & F.col("term").isin(sorted(terms)))
    return cond


def _literal_map(values: dict[str, float]) -> Column:
    pairs = []
    for key, value in sorted(values.items()):
        pairs += [F.lit(key), F.lit(float(value))]
    return F.create_map(*pairs) if pairs else F.create_map().cast("map<string,double>")


def clause_key(field: Column | str, term: Column | str) -> Column:
    """One text key for a (field, term) clause, used to look up clause weights."""
    f = F.col(field) if isinstance(field, str) else field
    t = F.col(term) if isinstance(term, str) else term
    return F.concat_ws("\u0000", f, t)


class Clause(NamedTuple):
    """One indexed term that documents must, should or must not hold, and the weight of holding it."""

    field: str
    term: str
    occur: str = "should"
    boost: float = 1.0


def match_clauses(postings: DataFrame, clauses: Sequence[Clause], n_docs: int,
                  terms: DataFrame | None = None) -> DataFrame:
    """``doc_id, score, matched`` of the documents that answer the clauses, by the formula above.

    A document holds every ``must``, no ``must_not`` and, where nothing is required, some ``should``.  Excluded clauses
    enter no part of the score; repeated clauses each count.  A boost multiplies a clause's weight, and its idf in the
    query norm.  All of it comes from one aggregation of the matching postings.  Document frequencies of the
    query's own clauses are counted on the cluster (or read from the term dictionary ``terms`` when given) and
    only those few numbers come back, to build literal weights for the scoring pass.
    """
    scoring = [c for c in clauses if c.occur != "must_not"]
    if not scoring:
        return postings.limit(0).select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("matched"))
    wanted = {(c.field, c.term) for c in scoring}
    needed = {(c.field, c.term) for c in scoring if c.occur == "must"}
    excluded = {(c.field, c.term) for c in clauses if c.occur == "must_not"}
    source = terms
    if source is None:
        source = postings.filter(_clause_filter(list(wanted))).groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    dfs = {(r["field"], r["term"]): r["df"]
           for r in source.filter(_clause_filter(list(wanted))).select("field", "term", "df").collect()}
    idf = {c: 1.0 + math.log(n_docs / (dfs.get(c, 0) + 1)) for c in wanted}
    norm_sq = sum((idf[c.field, c.term] * c.boost) ** 2 for c in scoring)
    weights, copies = Counter(), Counter()
    for c in scoring:
        weights[c.field, c.term] += idf[c.field, c.term] ** 2 * c.boost
        copies[c.field, c.term] += 1
    key = clause_key("field", "term")

    def looked_up(values: dict) -> Column:
        return F.coalesce(F.try_element_at(_literal_map({"\u0000".join(c): v for c, v in values.items()}), key), F.lit(0.0))

    per_doc = postings.filter(_clause_filter(list(wanted | excluded))).groupBy("doc_id").agg(
        F.sum(F.sqrt(F.col("tf")) * looked_up(weights) / F.sqrt(F.col("field_len"))).alias("_sum"),
        F.sum(looked_up(copies)).cast("int").alias("matched"),
        F.sum(looked_up(dict.fromkeys(needed, 1))).alias("_needed"),
        F.sum(looked_up(dict.fromkeys(excluded, 1))).alias("_excluded"))
    query_norm = 1.0 / math.sqrt(norm_sq) if norm_sq > 0 else 0.0
    score = F.col("matched") / F.lit(float(len(scoring))) * F.lit(query_norm) * F.col("_sum")
    return (per_doc.filter((F.col("matched") > 0) & (F.col("_needed") == len(needed)) & (F.col("_excluded") == 0))
            .select("doc_id", F.round(score, SCORE_DIGITS).alias("score"), "matched"))


def score_clauses(postings: DataFrame, clauses: Sequence[tuple[str, str]], n_docs: int,
                  terms: DataFrame | None = None) -> DataFrame:
    """``doc_id, score, matched`` for documents holding any of the ``(field, term)`` clauses."""
    return match_clauses(postings, [Clause(field, term) for field, term in clauses], n_docs, terms)


def rank_by_score(scored: DataFrame, name: str = "rank", total_name: str | None = None) -> DataFrame:
    """Number hits from 1 by score descending, then doc_id; buckets keep each task small."""
    # Scores are nearly all distinct, so exact-score buckets are grouped by a rounded
    # log-score: the running sum over buckets then never runs as one long window.
    out = number_rows(scored, order_by=[F.col("score").desc(), F.col("doc_id").asc()],
                      buckets=[-F.col("score"), F.floor(F.col("doc_id") / F.lit(DOC_BLOCK))],
                      coarse=[-F.floor(F.log1p(F.col("score")) * F.lit(SCORE_STEPS))],
                      name=name, total_name=total_name)
    return out.withColumn(name, F.col(name).cast("int"))


def rank_by(scored: DataFrame, order: Sequence[str], name: str = "rank") -> DataFrame:
    """Number hits from 1 by ascending columns ending in doc_id."""
    buckets = [F.col(c) for c in order[:-1]] + [F.floor(F.col("doc_id") / F.lit(DOC_BLOCK))]
    out = number_rows(scored, order_by=list(order), buckets=buckets, name=name)
    return out.withColumn(name, F.col(name).cast("int"))


def search_terms(spark: SparkSession, postings: DataFrame, n_docs: int, text: str,
                 field: str = "title", terms: DataFrame | None = None) -> DataFrame:
    """Documents matching any query word in ``field``, scored and ranked."""
    words = sorted({t for _, t in analyze(spark, text)})
    scored = score_clauses(postings, [(field, t) for t in words], n_docs, terms)
    return rank_by_score(scored.select("doc_id", "score"))


def search_boolean(spark: SparkSession, postings: DataFrame, n_docs: int,
                   must: Sequence[tuple[str, str]] = (), should: Sequence[tuple[str, str]] = (),
                   must_not: Sequence[tuple[str, str]] = (), terms: DataFrame | None = None) -> DataFrame:
    """Documents with every must clause, no must_not clause and, without musts, some should."""
    clauses = [Clause(field, token, occur) for occur, given in (("must", must), ("should", should), ("must_not", must_not))
               for field, term in given for token in analyze_clause(spark, field, term)]
    return rank_by_score(match_clauses(postings, clauses, n_docs, terms).select("doc_id", "score"))


#: A clause of a typed query: "+" or "-", a field name and a colon, the word, "^" and a boost above zero.
_TYPED_CLAUSE = re.compile(
    r"([+-]?)(?:(" + "|".join((*TEXT_FIELDS, *KEYWORD_FIELDS)) + r"):)?(.+?)(?:\^(?=[0-9.]*[1-9])([0-9]+(?:\.[0-9]+)?|\.[0-9]+))?",
    re.DOTALL)
_OCCUR = {"+": "must", "-": "must_not", "": "should"}


def parse_query(spark: SparkSession, query: str, field: str = "title") -> list[Clause]:
    """Clauses of a query typed as one line, such as ``+essential body:stream^2 -category:Science``.

    White space separates clauses; ``field`` is searched where a clause names none.  In text fields every token
    of a word is a clause of its own, and words without tokens vanish; keyword words stay as typed.
    """
    out = []
    for part in query.split():
        sign, named, word, boost = _TYPED_CLAUSE.fullmatch(part).groups()
        searched = named or field
        out += [Clause(searched, token, _OCCUR[sign], float(boost or 1)) for token in analyze_clause(spark, searched, word)]
    return out


def best_hits(scored: DataFrame, docs: DataFrame, k: int = 10, fields: Sequence[str] = ("isbn", "title")) -> DataFrame:
    """The ``k`` best documents by score, then id, with stored fields; only they are sorted and joined."""
    best = scored.orderBy(F.col("score").desc(), "doc_id").limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("score").desc(), "doc_id")).cast("int"))
    return docs.select("doc_id", *fields).join(F.broadcast(ranked), "doc_id").select("rank", "doc_id", "score", *fields)


def search_phrase(spark: SparkSession, postings: DataFrame, field: str, words: str,
                  slop: int = 0) -> DataFrame:
    """Documents where the words occur in order within ``slop`` extra positions; ``freq`` matches.

    For each candidate start position the earliest position of each next word (at least
    its query distance further) is chained; the start matches when the chain's span
    exceeds the query's span by no more than ``slop``.  Greedy earliest choices give the
    shortest chain, so this is exact.  One row per document holding every word.
    """
    query = analyze(spark, words)
    if not query:
        return postings.limit(0).select("doc_id", F.lit(0).alias("freq"), F.lit(0).alias("rank"))
    terms = sorted({t for _, t in query})
    held = (postings.filter((F.col("field") == field) & F.col("term").isin(terms))
            .groupBy("doc_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("term", "positions"))).alias("_pos")))
    for t in terms:
        held = held.filter(F.element_at("_pos", F.lit(t)).isNotNull())
    q0 = query[0][0]
    span = query[-1][0] - q0
    steps = F.array(*[F.struct(F.element_at("_pos", F.lit(t)).alias("pos"), F.lit(p - pp).alias("gap"))
                      for (pp, _), (p, t) in zip(query, query[1:])])
    first = F.element_at("_pos", F.lit(query[0][1]))

    def chain_end(p0: Column) -> Column:
        if len(query) == 1:
            return p0
        return F.aggregate(steps, p0.cast("int"),
                           lambda acc, s: F.array_min(F.filter(s["pos"], lambda x: x >= acc + s["gap"])))

    starts = F.filter(first, lambda p0: (chain_end(p0) - p0 - F.lit(span)) <= F.lit(slop))
    freq = held.select("doc_id", F.size(starts).alias("freq")).filter(F.col("freq") >= 1)
    out = number_rows(freq, order_by=[F.col("freq").desc(), F.col("doc_id").asc()],
                      buckets=[-F.col("freq"), F.floor(F.col("doc_id") / F.lit(DOC_BLOCK))], name="rank")
    return out.select("doc_id", "freq", F.col("rank").cast("int"))


def _pattern_hits(postings: DataFrame, field: str, cond: Column, extra=()) -> DataFrame:
    hits = (postings.filter((F.col("field") == field) & cond)
            .groupBy("doc_id").agg(F.count(F.lit(1)).cast("int").alias("matched_terms"), *extra))
    return hits


def _text_value(field: str, value: str | None) -> str | None:
    return value.lower() if (value is not None and field not in KEYWORD_FIELDS) else value


def search_prefix(postings: DataFrame, field: str, prefix: str) -> DataFrame:
    """Documents holding a term of ``field`` that starts with ``prefix``."""
    p = _text_value(field, prefix)
    hits = _pattern_hits(postings, field, F.col("term").startswith(p))
    return rank_by(hits.withColumn("score", F.lit(1.0)), ["doc_id"]).select(
        "doc_id", "matched_terms", "score", "rank")


def wildcard_to_like(pattern: str) -> str:
    """``?`` is one character and ``*`` any run; every other character stands for itself."""
    out = []
    for ch in pattern:
        if ch == "?":
            out.append("_")
        elif ch == "*":
            out.append("%")
        elif ch in "_%\\":
            out.append("\\" + ch)
        else:
            out.append(ch)
    return "".join(out)


def search_wildcard(postings: DataFrame, field: str, pattern: str) -> DataFrame:
    """Documents holding a term that matches a ``?``/``*`` pattern as a whole."""
    p = wildcard_to_like(_text_value(field, pattern))
    hits = _pattern_hits(postings, field, F.col("term").like(p))
    return rank_by(hits.withColumn("score", F.lit(1.0)), ["doc_id"]).select(
        "doc_id", "matched_terms", "score", "rank")


def search_regex(postings: DataFrame, field: str, pattern: str) -> DataFrame:
    """Documents holding a term that the regular expression matches as a whole.

    The pattern is a Java regular expression; it must match the entire term, not a part
    of it.  Letters match in either case on a text field, whose terms are lower-cased.
    """
    case = "" if field in KEYWORD_FIELDS else "(?iu)"
    hits = _pattern_hits(postings, field, F.col("term").rlike(f"{case}^(?:{pattern})$"))
    return rank_by(hits.withColumn("score", F.lit(1.0)), ["doc_id"]).select(
        "doc_id", "matched_terms", "score", "rank")


def search_term_range(postings: DataFrame, field: str, lower: str | None = None, upper: str | None = None,
                      include_lower: bool = True, include_upper: bool = True) -> DataFrame:
    """Documents holding a term between two bounds in code-point order (either may be open)."""
    lo, hi = _text_value(field, lower), _text_value(field, upper)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((F.col("term") >= lo) if include_lower else (F.col("term") > lo))
    if hi is not None:
        cond = cond & ((F.col("term") <= hi) if include_upper else (F.col("term") < hi))
    hits = _pattern_hits(postings, field, cond)
    return rank_by(hits.withColumn("score", F.lit(1.0)), ["doc_id"]).select(
        "doc_id", "matched_terms", "score", "rank")


def search_fuzzy(postings: DataFrame, field: str, word: str, max_edits: int = 2) -> DataFrame:
    """Documents holding a term within ``max_edits`` Levenshtein edits of ``word``.

    The distance is computed once per distinct term of the field (far fewer than
    postings), with a cheap length check first; matching terms are joined back.
    """
    w = _text_value(field, word)
    terms = postings.filter(F.col("field") == field).select("term").distinct()
    close = (terms.filter(F.abs(F.char_length("term") - F.lit(len(w))) <= max_edits)
             .withColumn("_d", F.levenshtein(F.col("term"), F.lit(w)))
             .filter(F.col("_d") <= max_edits))
    hits = (postings.filter(F.col("field") == field).join(close, "term")
            .groupBy("doc_id").agg(F.min("_d").cast("int").alias("min_distance")))
    ranked = rank_by(hits.withColumn("score", F.lit(1.0)), ["min_distance", "doc_id"])
    return ranked.select("doc_id", "min_distance", "score", "rank")


def search_keyword(postings: DataFrame, field: str, value: str) -> DataFrame:
    """Documents whose keyword field equals ``value`` exactly (no analysis; null never matches)."""
    hits = postings.filter((F.col("field") == field) & (F.col("term") == value)).select("doc_id")
    return rank_by(hits.withColumn("score", F.lit(1.0)), ["doc_id"]).select("doc_id", "score", "rank")


def page_hits(ranked_with_total: DataFrame, start: int = 0, rows: int = 10) -> DataFrame:
    """Hits ranked ``start + 1`` to ``start + rows`` with the total number of matches."""
    return (ranked_with_total.filter((F.col("rank") > start) & (F.col("rank") <= start + rows))
            .select("rank", "doc_id", "score", F.col("total").cast("long")))


def fetch_hits(hits: DataFrame, docs: DataFrame, fields: Sequence[str] = ("title", "isbn", "category")) -> DataFrame:
    """Stored fields for ranked hits; hits for unknown documents are dropped."""
    return hits.join(docs.select("doc_id", *fields), "doc_id").select("rank", "doc_id", "score", *fields)


def top_hits(postings: DataFrame, docs: DataFrame, n_docs: int,
             queries: DataFrame, field: str = "title", k: int = 10, terms: DataFrame | None = None) -> DataFrame:
    """Answer a table of ``(query_id, text)`` with each query's ``k`` best documents.

    Query terms are joined to the postings on ``term``; document frequencies and query
    norms are computed per query on the cluster, and ``k`` hits per query are kept
    before any further shuffle.  Stored fields are attached to the kept hits only.
    """
    qterms = (queries.select("query_id", F.posexplode(raw_tokens(F.col("text"))).alias("_p", "term"))
              .filter(~is_stop_word(F.col("term"))).select("query_id", "term").distinct())
    fp = postings.filter(F.col("field") == field).select("term", "doc_id", "tf", "field_len")
    matched = qterms.join(fp, "term")
    if terms is not None:
        dfs = qterms.join(terms.filter(F.col("field") == field).select("term", "df"), "term")
    else:
        dfs = matched.groupBy("query_id", "term").agg(F.count(F.lit(1)).alias("df"))
    stats = (qterms.join(dfs, ["query_id", "term"], "left")
             .withColumn("idf", F.lit(1.0) + F.log(F.lit(float(n_docs)) / (F.coalesce(F.col("df"), F.lit(0)) + 1))))
    per_query = stats.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n_terms"), (F.lit(1.0) / F.sqrt(F.sum(F.col("idf") ** 2))).alias("qn"))
    contrib = matched.join(stats.select("query_id", "term", "idf"), ["query_id", "term"])
    per_doc = contrib.groupBy("query_id", "doc_id").agg(
        F.sum(F.sqrt("tf") * F.col("idf") ** 2 / F.sqrt("field_len")).alias("_sum"),
        F.count(F.lit(1)).alias("_m"))
    scored = per_doc.join(per_query, "query_id").select(
        "query_id", "doc_id",
        F.round(F.col("_m") / F.col("n_terms") * F.col("qn") * F.col("_sum"), SCORE_DIGITS).alias("score"))
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("doc_id").asc())
    best = scored.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return (best.join(docs.select("doc_id", "title", "isbn"), "doc_id")
            .select("query_id", "rank", "doc_id", "score", "title", "isbn"))


def export_documents(docs: DataFrame, key_col: str = "doc_id",
                     fields: Sequence[str] = ("doc_id", "title", "isbn", "category", "lang", "body")) -> DataFrame:
    """One object per document: key, JSON content with every field (nulls kept), title metadata."""
    content = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return docs.select(F.col(key_col).cast("string").alias("object_key"), content.alias("content"),
                       F.create_map(F.lit("title"), F.col("title")).alias("metadata"))
