"""Log intake: posted bodies split into line events, and redaction before logging bodies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.text import cut_utf8, utf8_bytes

# Redaction rules applied in order: (Java regular expression, replacement).  They hide
# passwords, bearer tokens, key ids, card numbers and e-mail addresses.
DEFAULT_REDACTIONS: tuple[tuple[str, str], ...] = (
    (r"(?i)\b(password|passwd|pwd)(\s*[=:]\s*)\S+", "$1$2[REDACTED]"),
    (r"(?i)\b(bearer\s+)[A-Za-z0-9._~+/=-]+", "$1[REDACTED]"),
    (r"(?i)\b(key_id|api_key|access_key|secret)(\s*[=:]\s*)\S+", "$1$2[REDACTED]"),
    (r"\b(?:\d[ -]?){12,18}\d\b", "[CARD]"),
    (r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+", "[EMAIL]"),
)


def split_posts(posts: DataFrame, col: str = "body") -> DataFrame:
    """One row per line of each body: ``post_id, position, line``.

    Trailing newlines are removed first and the rest is split on ``\\n`` only (a ``\\r``
    before it stays in the line).  Inner empty lines stay; an empty body gives one empty
    line; a null body or one made only of newlines gives nothing.
    """
    body = F.col(col)
    stripped = F.regexp_replace(body, r"\n+\z", "")
    keep = body.isNotNull() & ((body == "") | (stripped != ""))
    return (posts.filter(keep)
            .select("*", F.posexplode(F.split(stripped, "\n", -1)).alias("position", "line"))
            .withColumn("position", F.col("position").cast("int")))


def sanitize_bodies(posts: DataFrame, rules: Sequence[tuple[str, str]] = DEFAULT_REDACTIONS,
                    max_bytes: int = 1024, col: str = "body") -> DataFrame:
    """Redact with each rule in turn, then cap the UTF-8 form at ``max_bytes`` and mark cuts.

    Redaction comes first so that a cut can never hide a secret from its rule.  A cut
    body is its first ``max_bytes`` bytes (a split character as U+FFFD) plus ``...``.
    """
    redacted = F.col(col)
    for pattern, replacement in rules:
        redacted = F.regexp_replace(redacted, pattern, replacement)
    staged = (posts.withColumn("_red", redacted)
              .withColumn("n_bytes", F.octet_length(utf8_bytes(F.col("_red"))).cast("long")))
    cut = F.col("n_bytes") > F.lit(max_bytes)
    return staged.select(
        "*",
        F.when(cut, F.concat(cut_utf8(F.col("_red"), max_bytes), F.lit("..."))).otherwise(F.col("_red"))
        .alias("body_out"),
        F.coalesce(cut, F.lit(False)).alias("truncated"),
    ).drop("_red")
