r"""Personal data in text: patterns propose spans, checksums confirm them, nearby words adjust a score.

Everything is a Spark expression.  A text is split at each pattern's matches; the lengths of the
pieces and matches give every span its place in code points, and the ends of the pieces beside a
match are the context in which supporting words are looked for.

The patterns use possessive quantifiers and a look-behind so that a long run of digits or letters
without a match is scanned once, not once from each of its characters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT = 40


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: what proposes it, confirms it and supports it.

    ``needs`` is a cheap test that every text with a match passes.  ``confirm`` is a SQL condition on
    the matched text ``m``.  A span's score is ``score``, plus ``boost`` if one of the ``words`` stands
    within 40 characters; spans below one half are not reported.
    """

    name: str
    needs: str
    pattern: str
    confirm: str
    words: str
    score: float
    boost: float


def _count_digits(low: int, high: int) -> str:
    return f"length(regexp_replace(m, '[^0-9]', '')) between {low} and {high}"


#: Remainder by 97 of an account number: first four characters last, letters as 10 to 35.
MOD_97 = """aggregate(split(concat(substring(replace(m, ' ', ''), 5), left(m, 4)), ''), 0, (r, c) ->
    case when c = '' then r when c between '0' and '9' then (r * 10 + ascii(c) - 48) % 97
         else (r * 100 + ascii(c) - 55) % 97 end) = 1"""

#: These four are reported with or without supporting words.
BASE = (
    Kind("email", "contains(text, '@')",
         r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "true", "mail|contact|write", 0.8, 0.2),
    Kind("ip", r"rlike(text, '[0-9]\\.[0-9]')",
         r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         r"rlike(m, '^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$')",
         "address|host|server|login", 0.6, 0.2),
    Kind("card", r"rlike(text, '[0-9][ -]?[0-9]')",
         r"[0-9](?:[ -]?[0-9])++",
         f"{_count_digits(12, 19)} and luhn_check(regexp_replace(m, '[^0-9]', ''))",
         "card|visa|credit|debit|pay", 0.7, 0.3),
    Kind("phone", "contains(text, '+')",
         r"\+[0-9][ ().0-9-]+[0-9]",
         _count_digits(9, 15), "phone|call|tel|mobile|fax", 0.6, 0.3),
)
MORE = (
    Kind("iban", "rlike(text, '[A-Z]{2}[0-9]{2}')",
         r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         MOD_97, "iban|account|bank|transfer", 0.8, 0.2),
    Kind("local_phone", r"rlike(text, '[0-9]{3}[ .-][0-9]{4}')",
         r"(?<![A-Za-z0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![A-Za-z0-9-])",
         "true", "phone|call|tel|mobile|fax", 0.3, 0.4),
    Kind("social_security", r"rlike(text, '[0-9]{3}-[0-9]{2}-[0-9]{4}')",
         r"(?<![A-Za-z0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![A-Za-z0-9-])",
         "true", "ssn|social security", 0.3, 0.6),
)

SPAN = "struct<start:int,rank:int,kind:string,end:int,score:double>"


def _cut(kind: Kind) -> Column:
    """The text's matches of a pattern, and the pieces before, between and after them."""
    pattern = F.lit(kind.pattern)
    return F.when(F.expr(kind.needs), F.struct(F.split("text", pattern, -1).alias("pieces"),
                                               F.regexp_extract_all("text", pattern, F.lit(0)).alias("matches")))


def _spans(kind: Kind, rank: int, cut: str) -> Column:
    """Spans of one kind from its column of pieces and matches."""
    near = f"rlike(concat(right(x.piece, {CONTEXT}), ' ', left(x.after, {CONTEXT})), '(?i)(?:{kind.words})')"
    return F.expr(f"""aggregate(
        zip_with(zip_with({cut}.pieces, {cut}.matches, (piece, m) -> named_struct('piece', piece, 'm', m)),
                 slice({cut}.pieces, 2, size({cut}.matches)),
                 (x, after) -> named_struct('piece', x.piece, 'm', x.m, 'after', coalesce(after, ''))),
        named_struct('at', 0, 'spans', cast(array() as array<{SPAN}>)),
        (a, x) -> named_struct(
            'at', a.at + char_length(x.piece) + coalesce(char_length(x.m), 0),
            'spans', if(exists(array(x.m), m -> m is not null and {kind.confirm}),
                        concat(a.spans, array(named_struct(
                            'start', a.at + char_length(x.piece), 'rank', {rank}, 'kind', '{kind.name}',
                            'end', a.at + char_length(x.piece) + char_length(x.m),
                            'score', {kind.score}D + if({near}, {kind.boost}D, 0D)))),
                        a.spans)),
        a -> filter(a.spans, s -> s.score >= 0.5D))""")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``found`` to ``docs``: the spans of personal data in ``text``, sorted by start, then kind.

    Each span has ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``score``.  Spans of
    one kind never overlap; those of two kinds may.  A null or empty text has none.
    """
    kinds = [*BASE, *MORE]
    kept = [c for c in docs.columns if c not in ("text", "found")]
    cut = (docs.select(*kept, F.coalesce("text", F.lit("")).alias("text"))
           .select("*", *[_cut(kind).alias(f"_cut_{kind.name}") for kind in kinds]))
    none = F.expr(f"cast(array() as array<{SPAN}>)")
    spans = [F.coalesce(_spans(kind, rank, f"_cut_{kind.name}"), none) for rank, kind in enumerate(kinds)]
    return cut.select(*kept, "text", F.array_sort(F.concat(*spans)).alias("found"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per kind and the list of spans (``kind:start:end``) of each document.

    ``base_sha256`` is the digest of the list of the four kinds that need no supporting words.
    """
    base = F.filter("found", lambda s: s["rank"] < len(BASE))
    counts = [F.expr(f"cast(size(filter(found, s -> s.kind = '{kind.name}')) as long) as n_{kind.name}") for kind in BASE]
    return find_personal_data(docs.select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
