"""Text expressions: UTF-8 decoding, tokenising and byte-safe truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# English stop words of the classic analyzer, dropped from text fields after positions are given.
STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such that the their "
    "then there these they this to was will with"
).split()

# A token is a maximal run of Unicode letters and decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def utf8_text(payload: Column) -> Column:
    """Decode bytes as UTF-8; an invalid sequence becomes U+FFFD instead of failing the row."""
    return F.make_valid_utf8(payload.cast("string"))


def utf8_bytes(text: Column) -> Column:
    """The UTF-8 bytes of a text (null stays null)."""
    return F.encode(text, "UTF-8")


def one_json_object(text: Column, schema: T.StructType) -> Column:
    """The JSON object that makes up the whole text, or null for anything else.

    Text after the object, a second object, single quotes and other JSON values are not accepted.
    """
    # The parser stops where the array ends.  Only if it gets to the closing element was the whole text one object.
    typed = T.ArrayType(T.StructType([*schema.fields, T.StructField("_closing", T.BooleanType())]))
    found = F.from_json(F.concat(F.lit("["), text, F.lit(', {"_closing": true}]')), typed, {"allowSingleQuotes": "false"})
    whole = text.rlike(r"(?s)^\s*\{.*\}\s*$") & (F.size(found) == 2) & F.get(found, F.lit(1))["_closing"]
    return F.when(whole, F.get(found, F.lit(0)).dropFields("_closing"))


def raw_tokens(text: Column) -> Column:
    """All lower-cased tokens of a text, stop words included, in order (empty for null).

    Tokens are found before they are lower-cased, which may turn a letter into two characters.
    """
    return F.coalesce(F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.lower),
                      F.array().cast("array<string>"))


def is_stop_word(term: Column) -> Column:
    """True for the English stop words that indexing drops."""
    return term.isin(STOP_WORDS)


def indexed_token_count(tokens: Column) -> Column:
    """Number of tokens left once stop words are removed (the field length used in scoring)."""
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.size(F.filter(tokens, lambda t: ~F.array_contains(stop, t)))


def cut_utf8(text: Column, max_bytes: int) -> Column:
    """The first ``max_bytes`` bytes of a text's UTF-8 form, a split character shown as U+FFFD."""
    return F.make_valid_utf8(F.substring(utf8_bytes(text), 1, max_bytes).cast("string"))
