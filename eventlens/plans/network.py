"""Connection jobs: socket tables parsed, labelled, resolved to hosts, counted and ranked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.times import timestamp_literal
from eventlens.operators import network as ops
from eventlens.session import use_utc
from eventlens.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    use_utc(spark)
    lines = read_table(spark, data_dir, "socket_lines")
    if since is not None:
        lines = lines.filter(F.col("snapshot_ts") >= timestamp_literal(since))
    return lines


def parse_sockets_v4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows of the IPv4 socket tables (tcp, udp, raw)."""
    return ops.parse_sockets_v4(_lines(spark, data_dir))


def parse_sockets_v6(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows of the IPv6 socket tables, addresses in compressed text form."""
    return ops.parse_sockets_v6(_lines(spark, data_dir))


def all_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows of all six socket tables, tagged by protocol."""
    return ops.all_connections(_lines(spark, data_dir))


def label_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections with protocol and state names and printable endpoints."""
    return ops.label_connections(ops.all_connections(_lines(spark, data_dir)))



def connection_states(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Connections per protocol and state name, with the devices and snapshot times they span."""
    conns = ops.all_connections(_lines(spark, data_dir, since))
    return ops.connection_states(ops.label_connections(conns, keep=("device", "snapshot_ts")))

def _resolved(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    conns = ops.all_connections(_lines(spark, data_dir, since))
    return ops.resolve_hosts(conns, read_table(spark, data_dir, "host_names"))


def resolve_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each connection's remote host name, or its address when the lookup misses."""
    return _resolved(spark, data_dir).select("line_id", "remote_addr", "host")


def host_counts(spark: SparkSession, data_dir: str, since=None) -> DataFrame:
    """Connections per remote host over all snapshots (optionally since a time)."""
    return ops.host_counts(_resolved(spark, data_dir, since))


def top_hosts(spark: SparkSession, data_dir: str, since=None, k: int = 20) -> DataFrame:
    """The ``k`` hosts with most connections, ties ordered by name."""
    return ops.top_hosts(ops.host_counts(_resolved(spark, data_dir, since)), k)


def host_shares(spark: SparkSession, data_dir: str, since=None, k: int = 20) -> DataFrame:
    """Whole connections job: the top hosts with their share of the shown connections."""
    return ops.host_shares(ops.top_hosts(ops.host_counts(_resolved(spark, data_dir, since)), k))



def host_shares_by_device(spark: SparkSession, data_dir: str, since=None, k: int = 5) -> DataFrame:
    """Each device's top remote hosts with their share of that device's shown connections."""
    return ops.device_host_shares(_resolved(spark, data_dir, since), k)


def connection_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole connection history job: when each socket of each polled device was opened, last seen and closed."""
    use_utc(spark)
    return ops.connection_lifetimes(read_table(spark, data_dir, "device_polls"))


def app_host_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole screen-time job: how long each application of each device was connected to each remote host per day."""
    use_utc(spark)
    return ops.application_host_time(read_table(spark, data_dir, "device_polls"), read_table(spark, data_dir, "host_names"))


_H = "[0-9A-Fa-f]"
_B = r"[ \t]+"


def _row_re(n: int) -> str:
    ep = f"({_H}{{{n}}}):({_H}{{4}})"
    return rf"^[ \t]*\d+:{_B}{ep}{_B}{ep}{_B}({_H}+){_B}{_H}+:{_H}+{_B}{_H}+:{_H}+{_B}{_H}+{_B}(\d+)(?:[ \t].*)?$"


def _hex(expr: str) -> str:
    return f"('0x' || {expr})::BIGINT"


def _v4(col: str) -> str:
    return " || '.' || ".join(_hex(f"substr({col}, {i}, 2)") + "::VARCHAR" for i in (7, 5, 3, 1))


def _net(col: str) -> str:
    parts = []
    for w in range(4):
        b = 8 * w + 1
        parts += [f"substr({col}, {b + 6}, 2)", f"substr({col}, {b + 4}, 2)",
                  f"substr({col}, {b + 2}, 2)", f"substr({col}, {b}, 2)"]
    return "upper(" + " || ".join(parts) + ")"


def _v6(col: str) -> str:
    net = _net(col)
    groups = "[" + ", ".join(
        f"lower(coalesce(nullif(ltrim(substr({net}, {4 * i + 1}, 4), '0'), ''), '0'))" for i in range(8)) + "]"
    flags = f"array_to_string(list_transform({groups}, lambda g: CASE WHEN g = '0' THEN '1' ELSE '0' END), '')"
    best = f"coalesce(list_max(list_transform(regexp_extract_all({flags}, '1+'), lambda r: length(r))), 0)"
    at = f"(strpos({flags}, repeat('1', {best})) - 1)"
    compressed = (f"array_to_string({groups}[1:{at}], ':') || '::' || "
                  f"array_to_string({groups}[{at} + {best} + 1:8], ':')")
    dotted = " || '.' || ".join(_hex(f"substr({net}, {25 + 2 * i}, 2)") + "::VARCHAR" for i in range(4))
    return (f"CASE WHEN substr({net}, 1, 24) = '00000000000000000000FFFF' THEN '::ffff:' || {dotted} "
            f"WHEN {best} >= 2 THEN {compressed} ELSE array_to_string({groups}, ':') END")


def _parsed_sql(protocols: tuple, n: int, to_ip) -> str:
    row = _row_re(n)
    plist = ", ".join(f"'{p}'" for p in protocols)
    return f"""
SELECT line_id, snapshot_ts, device, protocol,
       {to_ip("regexp_extract(line, '" + row + "', 1)")} AS local_ip,
       {_hex("regexp_extract(line, '" + row + "', 2)")}::INT AS local_port,
       {to_ip("regexp_extract(line, '" + row + "', 3)")} AS remote_ip,
       {_hex("regexp_extract(line, '" + row + "', 4)")}::INT AS remote_port,
       {_hex("regexp_extract(line, '" + row + "', 5)")}::INT AS state,
       CAST(regexp_extract(line, '{row}', 6) AS BIGINT) AS uid
FROM socket_lines WHERE protocol IN ({plist}) AND regexp_matches(line, '{row}')
"""


PARSE_SOCKETS_V4_SQL = _parsed_sql(ops.V4_PROTOCOLS, 8, _v4)
PARSE_SOCKETS_V6_SQL = _parsed_sql(ops.V6_PROTOCOLS, 32, _v6)
ALL_CONNECTIONS_SQL = f"{PARSE_SOCKETS_V4_SQL} UNION ALL {PARSE_SOCKETS_V6_SQL}"

LABEL_CONNECTIONS_SQL = f"""
WITH c AS ({ALL_CONNECTIONS_SQL})
SELECT line_id,
       CASE protocol WHEN 'tcp' THEN 'TCP4' WHEN 'udp' THEN 'UDP4' WHEN 'raw' THEN 'RAW4'
                     WHEN 'tcp6' THEN 'TCP6' WHEN 'udp6' THEN 'UDP6' WHEN 'raw6' THEN 'RAW6' ELSE '????' END
         AS protocol_label,
       CASE WHEN protocol IN ('udp', 'udp6') AND state = 7 THEN 'LISTEN'
            ELSE coalesce(['ESTABLISHED', 'SYN_SENT', 'SYN_RECV', 'FIN_WAIT1', 'FIN_WAIT2', 'TIME_WAIT', 'CLOSE',
                           'CLOSE_WAIT', 'LAST_ACK', 'LISTEN', 'CLOSING'][CASE WHEN state BETWEEN 1 AND 11 THEN state END],
                          'UNKNOWN') END AS status,
       regexp_replace(local_ip, '^::ffff:', '') || ':' || CASE WHEN local_port = 0 THEN '*' ELSE local_port::VARCHAR END
         AS local,
       regexp_replace(remote_ip, '^::ffff:', '') || ':' || CASE WHEN remote_port = 0 THEN '*' ELSE remote_port::VARCHAR END
         AS remote,
       uid
FROM c
"""

RESOLVE_HOSTS_SQL = f"""
WITH c AS ({ALL_CONNECTIONS_SQL}), a AS (SELECT line_id, regexp_replace(remote_ip, '^::ffff:', '') AS remote_addr FROM c)
SELECT a.line_id, a.remote_addr, coalesce(h.host, a.remote_addr) AS host
FROM a LEFT JOIN host_names h ON h.ip = a.remote_addr
"""

HOST_COUNTS_SQL = f"SELECT host, count(*)::BIGINT AS n FROM ({RESOLVE_HOSTS_SQL}) GROUP BY host"

TOP_HOSTS_SQL = f"""
SELECT rank, host, n FROM (
  SELECT row_number() OVER (ORDER BY n DESC, host COLLATE "C")::INT AS rank, host, n FROM ({HOST_COUNTS_SQL}))
WHERE rank <= 20
"""

HOST_SHARES_SQL = f"""
SELECT rank, host, n, 100.0 * n / sum(n) OVER () AS share_pct FROM ({TOP_HOSTS_SQL})
"""

HOST_SHARES_BY_DEVICE_SQL = f"""
WITH h AS (SELECT s.device, r.host FROM ({RESOLVE_HOSTS_SQL}) r JOIN socket_lines s USING (line_id)),
c AS (SELECT device, host, count(*)::BIGINT AS n FROM h GROUP BY ALL),
t AS (SELECT device, row_number() OVER (PARTITION BY device ORDER BY n DESC, host COLLATE "C")::INT AS rank, host, n
      FROM c)
SELECT device, rank, host, n, 100.0 * n / sum(n) OVER (PARTITION BY device) AS share_pct
FROM (SELECT * FROM t WHERE rank <= 5)
"""

CONNECTION_STATES_SQL = f"""
WITH l AS ({LABEL_CONNECTIONS_SQL}), c AS ({ALL_CONNECTIONS_SQL})
SELECT l.protocol_label, l.status, count(*)::BIGINT AS n, count(DISTINCT c.device)::BIGINT AS n_devices,
       min(c.snapshot_ts) AS first_seen, max(c.snapshot_ts) AS last_seen
FROM l JOIN c USING (line_id) GROUP BY l.protocol_label, l.status
"""

CONNECTION_LIFETIMES_SQL = f"""
WITH p AS (SELECT device, snapshot_ts, row_number() OVER (PARTITION BY device ORDER BY snapshot_ts) AS poll,
                  count(*) OVER (PARTITION BY device) AS polls
           FROM (SELECT DISTINCT device, snapshot_ts FROM device_polls)),
c AS (SELECT DISTINCT device, protocol, local_ip, local_port, remote_ip, remote_port, snapshot_ts
      FROM ({ALL_CONNECTIONS_SQL.replace("socket_lines", "device_polls")})),
r AS (SELECT c.*, poll, polls, poll - row_number() OVER (
        PARTITION BY device, protocol, local_ip, local_port, remote_ip, remote_port ORDER BY poll) AS run
      FROM c JOIN p USING (device, snapshot_ts))
SELECT device, protocol, local_ip, local_port, remote_ip, remote_port, min(snapshot_ts) AS first_seen,
       max(snapshot_ts) AS last_seen, count(*)::BIGINT AS n_polls, max(poll) < max(polls) AS closed
FROM r GROUP BY device, protocol, local_ip, local_port, remote_ip, remote_port, run
"""

APP_HOST_TIME_SQL = f"""
WITH p AS (SELECT device, snapshot_ts, lead(snapshot_ts) OVER (PARTITION BY device ORDER BY snapshot_ts) AS next_ts
           FROM (SELECT DISTINCT device, snapshot_ts FROM device_polls)),
c AS (SELECT DISTINCT device, snapshot_ts, uid, remote_ip, (protocol, local_ip, local_port, remote_port) AS socket
      FROM ({ALL_CONNECTIONS_SQL.replace("socket_lines", "device_polls")}) WHERE remote_port <> 0),
s AS (SELECT DISTINCT a.device, a.uid, coalesce(h.host, regexp_replace(a.remote_ip, '^::ffff:', '')) AS host,
             p.snapshot_ts AS t0, p.next_ts AS t1
      FROM c a JOIN p USING (device, snapshot_ts)
      JOIN c b ON b.device = a.device AND b.snapshot_ts = p.next_ts AND b.uid = a.uid AND b.remote_ip = a.remote_ip
              AND b.socket = a.socket
      LEFT JOIN host_names h ON h.ip = regexp_replace(a.remote_ip, '^::ffff:', '')),
d AS (SELECT *, unnest(generate_series(date_trunc('day', t0), t1, INTERVAL 1 DAY)) AS d0 FROM s)
SELECT device, d0::DATE AS day, uid, host,
       sum(epoch_us(least(t1, d0 + INTERVAL 1 DAY)) - epoch_us(greatest(t0, d0))) / 1e6 AS seconds
FROM d GROUP BY ALL HAVING seconds > 0
"""
