"""Connections: collected socket tables parsed, labelled, resolved and counted per host.

Rows are the kernel's socket tables (tcp, udp, raw and their v6 forms) as text, one
row per line with the device and snapshot time.  Headers and torn rows give nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.inet import with_ipv4_text, with_ipv6_text
from eventlens.functions.sequence import number_rows

V4_PROTOCOLS = ("tcp", "udp", "raw")
V6_PROTOCOLS = ("tcp6", "udp6", "raw6")

_HEX = "[0-9A-Fa-f]"
_BLANK = "[ \\t]+"


def _row_pattern(addr_digits: int) -> str:
    endpoint = f"({_HEX}{{{addr_digits}}}):({_HEX}{{4}})"
    return (f"^[ \\t]*\\d+:{_BLANK}{endpoint}{_BLANK}{endpoint}{_BLANK}({_HEX}+){_BLANK}"
            f"{_HEX}+:{_HEX}+{_BLANK}{_HEX}+:{_HEX}+{_BLANK}{_HEX}+{_BLANK}(\\d+)(?:[ \\t].*)?\\z")


V4_ROW = _row_pattern(8)
V6_ROW = _row_pattern(32)

PROTOCOL_LABELS = {"tcp": "TCP4", "udp": "UDP4", "raw": "RAW4", "tcp6": "TCP6", "udp6": "UDP6", "raw6": "RAW6"}
# Socket states 1 to 11 in kernel order.
STATE_NAMES = ("ESTABLISHED", "SYN_SENT", "SYN_RECV", "FIN_WAIT1", "FIN_WAIT2", "TIME_WAIT", "CLOSE",
               "CLOSE_WAIT", "LAST_ACK", "LISTEN", "CLOSING")

COLUMNS = ("line_id", "snapshot_ts", "device", "protocol", "local_ip", "local_port", "remote_ip",
           "remote_port", "state", "uid")


def _parse(lines: DataFrame, protocols, pattern: str, to_ip) -> DataFrame:
    # The row is matched once into its raw fields; addresses are then converted from
    # those columns, so the pattern is not evaluated again for every derived value.
    raw = (lines.filter(F.col("protocol").isin(*protocols))
           .select("line_id", "snapshot_ts", "device", "protocol",
                   F.when(F.col("line").rlike(pattern), F.struct(
                       *[F.regexp_extract("line", pattern, i).alias(f"g{i}") for i in range(1, 7)]))
                   .alias("_f"))
           .filter(F.col("_f").isNotNull()))
    out = raw.select("line_id", "snapshot_ts", "device", "protocol",
                     F.col("_f.g1").alias("local_ip"),
                     F.conv(F.col("_f.g2"), 16, 10).cast("int").alias("local_port"),
                     F.col("_f.g3").alias("remote_ip"),
                     F.conv(F.col("_f.g4"), 16, 10).cast("int").alias("remote_port"),
                     F.conv(F.col("_f.g5"), 16, 10).try_cast("int").alias("state"),
                     F.col("_f.g6").try_cast("long").alias("uid"))
    return to_ip(to_ip(out, "local_ip"), "remote_ip").select(*COLUMNS)


def parse_sockets_v4(lines: DataFrame) -> DataFrame:
    """IPv4 rows (tcp, udp, raw) to addresses, ports, state and owner."""
    return _parse(lines, V4_PROTOCOLS, V4_ROW, with_ipv4_text)


def parse_sockets_v6(lines: DataFrame) -> DataFrame:
    """IPv6 rows (tcp6, udp6, raw6), addresses printed in compressed text form."""
    return _parse(lines, V6_PROTOCOLS, V6_ROW, with_ipv6_text)


def all_connections(lines: DataFrame) -> DataFrame:
    """All six socket tables parsed into one connection table; duplicates stay."""
    return parse_sockets_v4(lines).unionByName(parse_sockets_v6(lines))


def _endpoint(ip: Column, port: Column) -> Column:
    shown = F.when(port == 0, F.lit("*")).otherwise(port.cast("string"))
    return F.concat(F.regexp_replace(ip, "^::ffff:", ""), F.lit(":"), shown)


def label_connections(conns: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Protocol and state names and printable ``ip:port`` endpoints (port 0 as ``*``).

    ``keep`` names further columns of ``conns`` to pass through (for example ``device``).
    """
    proto = F.coalesce(F.try_element_at(
        F.create_map(*[F.lit(x) for kv in PROTOCOL_LABELS.items() for x in kv]), F.col("protocol")), F.lit("????"))
    names = F.create_map(*[x for i, n in enumerate(STATE_NAMES, 1) for x in (F.lit(i), F.lit(n))])
    status = (F.when(F.col("protocol").isin("udp", "udp6") & (F.col("state") == 7), F.lit("LISTEN"))
              .otherwise(F.coalesce(F.try_element_at(names, F.col("state")), F.lit("UNKNOWN"))))
    return conns.select("line_id", proto.alias("protocol_label"), status.alias("status"),
                        _endpoint(F.col("local_ip"), F.col("local_port")).alias("local"),
                        _endpoint(F.col("remote_ip"), F.col("remote_port")).alias("remote"), "uid", *keep)


def resolve_hosts(conns: DataFrame, hosts: DataFrame) -> DataFrame:
    """Remote address to host name from a lookup table unique on ``ip``; the address when unknown.

    No network lookups are made.  The lookup table is joined by Spark's own choice of
    strategy, which broadcasts it when its measured size is small.
    """
    addr = conns.withColumn("remote_addr", F.regexp_replace("remote_ip", "^::ffff:", ""))
    lookup = hosts.select(F.col("ip").alias("_ip"), F.col("host").alias("_host"))
    joined = addr.join(lookup, addr["remote_addr"] == lookup["_ip"], "left")
    return joined.withColumn("host", F.coalesce(F.col("_host"), F.col("remote_addr"))).drop("_ip", "_host")


def host_counts(resolved: DataFrame) -> DataFrame:
    """Connection rows per host; partial counts combine before the shuffle, so a hot host is cheap."""
    return resolved.groupBy("host").agg(F.count(F.lit(1)).alias("n"))


def top_hosts(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts with most connections, ranked by count then name; ties all eligible."""
    top = counts.orderBy(F.col("n").desc(), F.col("host").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("host").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "host", "n")


def host_shares(top: DataFrame) -> DataFrame:
    """Each shown host's percentage of the shown hosts' connections (the shares add up to 100)."""
    return top.withColumn("share_pct", F.lit(100.0) * F.col("n") / F.sum("n").over(Window.partitionBy()))


def device_host_shares(resolved: DataFrame, k: int = 5) -> DataFrame:
    """Per device, its ``k`` busiest remote hosts with each one's share of them.

    Hosts are ranked within a device by connection count, then name; ``share_pct`` is
    a host's percentage of the connections of the device's shown hosts.  Counts are
    combined per task before the shuffle, and the per-device ranking keeps only the
    first ``k`` rows of each device, which Spark can cut before its shuffle too.
    """
    counts = resolved.groupBy("device", "host").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("device").orderBy(F.col("n").desc(), F.col("host").asc())))
    top = ranked.filter(F.col("rank") <= k)
    shown = F.sum("n").over(Window.partitionBy("device"))
    return top.select("device", F.col("rank").cast("int").alias("rank"), "host", "n",
                      (F.lit(100.0) * F.col("n") / shown).alias("share_pct"))


def connection_states(labelled: DataFrame) -> DataFrame:
    """Connections per protocol label and state name, with the devices and snapshots they span.

    ``labelled`` is the output of ``label_connections`` keeping ``device`` and
    ``snapshot_ts``; partial counts combine before the shuffle.
    """
    return labelled.groupBy("protocol_label", "status").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("device").alias("n_devices"),
        F.min("snapshot_ts").alias("first_seen"), F.max("snapshot_ts").alias("last_seen"))


POLL_CHUNK = 1 << 14


def numbered_polls(lines: DataFrame) -> DataFrame:
    """The polls of each device, the distinct snapshot times of all its rows, numbered in ``_poll``; ``_polls`` counts them."""
    return number_rows(lines.select("device", "snapshot_ts").distinct(), ["snapshot_ts"], ["device"],
                       [F.date_trunc("day", "snapshot_ts")], name="_poll", total_name="_polls")


def connection_lifetimes(lines: DataFrame) -> DataFrame:
    """Lives of connections: longest runs of successive polls of a device that all list the connection.

    A device's polls are the distinct snapshot times of all its rows, whatever they hold.  A connection is its
    device, protocol and endpoints.  One poll without it ends its life, a pause between polls does not.  ``closed`` tells
    whether the device was polled again after the life's last poll.

    Polls are numbered per device, so a life is a run of adjacent numbers.  Runs are found inside
    chunks of polls and then joined across chunks, so a socket that stays open for years is not one task.
    """
    connection = ["device", "protocol", "local_ip", "local_port", "remote_ip", "remote_port"]
    seen = (all_connections(lines).select(*connection, "snapshot_ts").distinct().join(numbered_polls(lines), ["device", "snapshot_ts"])
            .withColumn("_chunk", F.floor(F.col("_poll") / POLL_CHUNK)))
    in_chunk = Window.partitionBy(*connection, "_chunk").orderBy("_poll")
    parts = (seen.withColumn("_run", F.col("_poll") - F.row_number().over(in_chunk))
             .groupBy(*connection, "_chunk", "_run")
             .agg(F.min("_poll").alias("_from"), F.max("_poll").alias("_to"), F.min("snapshot_ts").alias("first_seen"),
                  F.max("snapshot_ts").alias("last_seen"), F.first("_polls").alias("_polls")))
    over_chunks = Window.partitionBy(*connection).orderBy("_from")
    begins = F.coalesce(F.lag("_to").over(over_chunks) + 1 != F.col("_from"), F.lit(True))
    lives = parts.withColumn("_begins", begins.cast("long")).withColumn("_life", F.sum("_begins").over(over_chunks))
    return lives.groupBy(*connection, "_life").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
        F.sum(F.col("_to") - F.col("_from") + 1).alias("n_polls"),
        (F.max("_to") < F.max("_polls")).alias("closed")).drop("_life")


def application_host_time(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    """Seconds per device, UTC day, application (``uid``) and remote host in which a socket between them was open.

    The pause between two successive polls of a device counts if one socket is listed in both, and counts once however
    many sockets there are.  Sockets without a remote end (port 0) are left out.

    A listed socket stands at the end of one pause and at the start of the next, so each of its rows is sent to both;
    a pause that received two different times was bridged.  No socket's history is ever sorted in one task.
    """
    socket = ["device", "uid", "protocol", "local_ip", "local_port", "remote_ip", "remote_port"]
    listed = all_connections(lines).filter("remote_port <> 0").join(numbered_polls(lines), ["device", "snapshot_ts"])
    bridged = (listed.select(*socket, "snapshot_ts", F.explode(F.array(F.col("_poll") - 1, F.col("_poll"))).alias("_pause"))
               .groupBy(*socket, "_pause").agg(F.min("snapshot_ts").alias("_from"), F.max("snapshot_ts").alias("_to"))
               .filter(F.col("_from") < F.col("_to")))
    connected = resolve_hosts(bridged, hosts).select("device", "uid", "host", "_from", "_to").distinct()
    days = connected.withColumn("day", F.explode(F.sequence(F.to_date("_from"), F.to_date("_to"))))
    begin = F.greatest("_from", F.col("day").cast("timestamp"))
    end = F.least("_to", F.date_add("day", 1).cast("timestamp"))
    return (days.withColumn("_micros", F.unix_micros(end) - F.unix_micros(begin)).filter("_micros > 0")
            .groupBy("device", "day", "uid", "host").agg((F.sum("_micros") / F.lit(1e6)).alias("seconds")))
