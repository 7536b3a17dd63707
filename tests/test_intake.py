from eventlens.operators import intake as ops


def posts_df(spark, bodies):
    return spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "post_id long, body string")


def test_split_rules(spark):
    bodies = ["a\n\nb\n\n", "", "\n\n", None, "x\r\ny\r\n", "one"]
    got = {}
    for r in ops.split_posts(posts_df(spark, bodies)).collect():
        got.setdefault(r.post_id, []).append((r.position, r.line))
    assert {k: sorted(v) for k, v in got.items()} == {
        0: [(0, "a"), (1, ""), (2, "b")], 1: [(0, "")], 4: [(0, "x\r"), (1, "y\r")], 5: [(0, "one")]}


def test_truncation_at_byte_limit(spark):
    bodies = ["a" * 1024, "a" * 1025, "a" * 1023 + "é", None]
    got = {r.post_id: r for r in ops.sanitize_bodies(posts_df(spark, bodies), rules=()).collect()}
    assert (got[0].body_out, got[0].truncated, got[0].n_bytes) == ("a" * 1024, False, 1024)
    assert (got[1].body_out, got[1].truncated, got[1].n_bytes) == ("a" * 1024 + "...", True, 1025)
    assert got[2].body_out == "a" * 1023 + "�..." and got[2].truncated
    assert (got[3].body_out, got[3].truncated, got[3].n_bytes) == (None, False, None)


def test_redaction_before_cut(spark):
    # Made-up secrets for the test.
    body = "x" * 1020 + " password=hunter2 contact ann@example.test Bearer abc.def card 4000-1234-5678-0000"
    out = ops.sanitize_bodies(posts_df(spark, [body]), max_bytes=2000).collect()[0]
    assert "hunter2" not in out.body_out and "ann@example.test" not in out.body_out
    assert "abc.def" not in out.body_out and "4000-1234" not in out.body_out
    cut = ops.sanitize_bodies(posts_df(spark, ["password=" + "s" * 2000]), max_bytes=20).collect()[0]
    assert (cut.body_out, cut.truncated) == ("password=[REDACTED]", False)
    long_cut = ops.sanitize_bodies(posts_df(spark, ["password=" + "s" * 20 + " " + "t" * 40]), max_bytes=25).collect()[0]
    assert long_cut.body_out == "password=[REDACTED] ttttt..." and long_cut.truncated
