import datetime as dt
import ipaddress

from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.operators import network as ops

T0 = dt.datetime(2024, 3, 1)
ROW1 = "   0: 0100007F:1F90 0A0200C0:01BB 01 00000000:00000000 00:00000000 00000000  1000"
ROW2 = "   1: 00000000:0035 00000000:0000 07 00000000:00000000 00:00000000 00000000     0"
HEADER = "  sl  local_address rem_address   st tx_queue rx_queue tr tm->when retrnsmt   uid  timeout inode"


def lines_df(spark, rows):
    return spark.createDataFrame([(i, T0, "dev", p, line) for i, (p, line) in enumerate(rows)],
                                 "line_id long, snapshot_ts timestamp, device string, protocol string, line string")


def v6_row(local_hex, remote_hex="0" * 32):
    return f"   0: {local_hex}:0050 {remote_hex}:0000 0A 00000000:00000000 00:00000000 00000000  1000 0 1"


def test_v4_rows_and_labels(spark):
    df = lines_df(spark, [("tcp", HEADER), ("tcp", ROW1), ("udp", ROW2), ("raw", ROW2), ("tcp", "   6: 08"),
                          ("icmp", ROW1)])
    conns = ops.all_connections(df)
    got = {r.line_id: r for r in ops.label_connections(conns).collect()}
    assert set(got) == {1, 2, 3}
    assert (got[1].protocol_label, got[1].status, got[1].local, got[1].remote, got[1].uid) == (
        "TCP4", "ESTABLISHED", "127.0.0.1:8080", "192.0.2.10:443", 1000)
    assert (got[2].status, got[2].local, got[2].remote) == ("LISTEN", "0.0.0.0:53", "0.0.0.0:*")
    assert got[3].status == "CLOSE"


def test_v6_examples(spark):
    cases = {"00000000000000000000000001000000": "::1",
             "0000000000000000FFFF00000A0200C0": "::ffff:192.0.2.10",
             "B80D0120000000000000000001000000": "2001:db8::1"}
    df = lines_df(spark, [("tcp6", v6_row(h)) for h in cases])
    got = {r.line_id: r.local_ip for r in ops.parse_sockets_v6(df).collect()}
    assert [got[i] for i in range(3)] == list(cases.values())


def le_hex(addr: ipaddress.IPv6Address) -> str:
    raw = addr.packed
    return "".join(raw[w * 4:(w + 1) * 4][::-1].hex().upper() for w in range(4))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(
    st.integers(0, 2 ** 128 - 1),
    st.builds(lambda a, b: (a << 64) | b, st.integers(0, 2 ** 16), st.integers(0, 2 ** 16)),
    st.builds(lambda z: (0xFFFF << 32) | z, st.integers(0, 2 ** 32 - 1)),
    st.builds(lambda a, b: (a << 112) | (b << 16), st.integers(0, 2 ** 16 - 1), st.integers(0, 3))),
    min_size=1, max_size=25))
def test_v6_text_matches_python(spark, values):
    addrs = [ipaddress.IPv6Address(v) for v in values]
    df = lines_df(spark, [("udp6", v6_row(le_hex(a))) for a in addrs])
    got = {r.line_id: r.local_ip for r in ops.parse_sockets_v6(df).collect()}
    for i, a in enumerate(addrs):
        expected = str(a) if a.ipv4_mapped is None else f"::ffff:{a.ipv4_mapped}"
        assert got[i] == expected, (a, got[i])


def test_hosts_counts_and_shares(spark):
    hosts = spark.createDataFrame([("192.0.2.10", "Web.example"), ("192.0.2.11", "db.example")], "ip string, host string")
    rows = []
    for remote, n in (("0A0200C0", 10), ("0B0200C0", 7), ("0C0200C0", 5), ("0D0200C0", 3)):
        rows += [("tcp", f"   0: 0100007F:1F90 {remote}:01BB 01 00000000:00000000 00:00000000 00000000  1000")] * n
    resolved = ops.resolve_hosts(ops.all_connections(lines_df(spark, rows)), hosts)
    top = ops.host_shares(ops.top_hosts(ops.host_counts(resolved), k=20)).orderBy("rank").collect()
    assert [(r.host, r.n, round(r.share_pct)) for r in top] == [
        ("Web.example", 10, 40), ("db.example", 7, 28), ("192.0.2.12", 5, 20), ("192.0.2.13", 3, 12)]
    assert [r.host for r in ops.top_hosts(ops.host_counts(resolved), k=2).orderBy("rank").collect()] == [
        "Web.example", "db.example"]


def test_device_host_shares_rank_within_each_device(spark):
    rows = ([("d1", "b")] * 3 + [("d1", "a")] * 3 + [("d1", "c")] * 2 + [("d1", "z")]
            + [("d2", "a")] * 4 + [("d2", "q")])
    resolved = spark.createDataFrame(rows, "device string, host string")
    got = [(r.device, r.rank, r.host, r.n, round(r.share_pct, 6))
           for r in ops.device_host_shares(resolved, k=3).orderBy("device", "rank").collect()]
    assert got == [("d1", 1, "a", 3, 37.5), ("d1", 2, "b", 3, 37.5), ("d1", 3, "c", 2, 25.0),
                   ("d2", 1, "a", 4, 80.0), ("d2", 2, "q", 1, 20.0)]
