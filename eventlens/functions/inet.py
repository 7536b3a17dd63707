"""Socket-table addresses: little-endian hex to dotted IPv4 and compressed IPv6 text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _byte(hex_text: Column, start: int) -> Column:
    return F.conv(F.substring(hex_text, start, 2), 16, 10)


def ipv4_from_le_hex(hex8: Column) -> Column:
    """8 hex digits holding four bytes in little-endian order, as dotted decimal."""
    return F.concat_ws(".", _byte(hex8, 7), _byte(hex8, 5), _byte(hex8, 3), _byte(hex8, 1))


def _network_order(hex32: Column) -> Column:
    """32 hex digits of four little-endian 32-bit words, as 32 hex digits in network order."""
    words = []
    for w in range(4):
        base = 8 * w + 1
        words += [F.substring(hex32, base + 6, 2), F.substring(hex32, base + 4, 2),
                  F.substring(hex32, base + 2, 2), F.substring(hex32, base, 2)]
    return F.upper(F.concat(*words))


def with_ipv4_text(df: DataFrame, col: str) -> DataFrame:
    """Replace a column of 8 little-endian hex digits with its dotted IPv4 text."""
    return df.withColumn(col, ipv4_from_le_hex(F.col(col)))


def with_ipv6_text(df: DataFrame, col: str) -> DataFrame:
    """Replace a column of 32 hex digits (four little-endian words) with compressed IPv6 text.

    Groups are lower-case hex without leading zeros; the first longest run of two or more
    zero groups becomes ``::``; IPv4-mapped addresses print as ``::ffff:a.b.c.d``.  Zero
    groups are marked in an eight-character flag string, so the longest run is found with
    plain string searches.  The steps are separate columns, each computed once per row.
    """
    net, groups, flags = f"_{col}_net", f"_{col}_groups", f"_{col}_flags"
    staged = df.withColumn(net, _network_order(F.col(col)))
    staged = staged.withColumn(groups, F.array(
        *[F.lower(F.conv(F.substring(F.col(net), 4 * i + 1, 4), 16, 16)) for i in range(8)]))
    staged = staged.withColumn(flags, F.concat(
        *[F.when(F.substring(F.col(net), 4 * i + 1, 4) == "0000", F.lit("1")).otherwise(F.lit("0"))
          for i in range(8)]))
    best = F.lit(0)
    for length in range(2, 9):
        best = F.when(F.instr(F.col(flags), "1" * length) > 0, F.lit(length)).otherwise(best)
    staged = staged.withColumn(f"_{col}_best", best)
    best = F.col(f"_{col}_best")
    at = F.expr(f"instr(`{flags}`, repeat('1', `_{col}_best`))") - 1
    compressed = F.concat(
        F.array_join(F.slice(F.col(groups), F.lit(1), at), ":"), F.lit("::"),
        F.array_join(F.slice(F.col(groups), at + best + 1, F.lit(8) - at - best), ":"))
    text = F.when(best >= 2, compressed).otherwise(F.array_join(F.col(groups), ":"))
    mapped = F.substring(F.col(net), 1, 24) == F.lit("00000000000000000000FFFF")
    dotted = F.concat_ws(".", *[F.conv(F.substring(F.col(net), 25 + 2 * i, 2), 16, 10) for i in range(4)])
    return (staged.withColumn(col, F.when(mapped, F.concat(F.lit("::ffff:"), dotted)).otherwise(text))
            .drop(net, groups, flags, f"_{col}_best"))
