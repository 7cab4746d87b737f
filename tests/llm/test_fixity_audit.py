from pyspark.sql import functions as F

from marketlens.llm.fixity_audit import audit, hash_tree, warc_record


def compare(spark, original, replica):
    tables = [spark.createDataFrame(rows, "file string, offset bigint, record binary") for rows in (original, replica)]
    return {tuple(r) for r in audit(*map(hash_tree, tables)).collect()}


def test_damage_is_located(spark):
    """The damage to the second replica is made up."""
    good = [(name, n * 300_000, f"{name}{n}".encode()) for name in ("a", "b", "c") for n in range(200)]
    assert compare(spark, good, good) == set()
    damaged = {(f, o): (f, o, r) for f, o, r in good}
    damaged["a", 600_000] = ("a", 600_000, b"flipped")
    del damaged["b", 0]
    damaged["b", 100 << 20] = ("b", 100 << 20, b"appended")
    expected = {("a", 600_000, "changed"), ("b", 0, "missing"), ("b", 100 << 20, "extra")}
    assert compare(spark, good, list(damaged.values())) == expected


def test_odd_records(spark):
    odd = [(None, 0, b"x"), ("a", None, b"y"), ("a", 5, None), ("a", 5, b""), ("a", 5, b"")]
    assert compare(spark, odd, odd) == set()
    assert compare(spark, odd, odd[:4]) == {("a", 5, "changed")}
    assert compare(spark, odd, odd[1:]) == {(None, 0, "missing")}
    assert compare(spark, [], []) == set()
    assert compare(spark, [("a", 0, b"")], []) == {("a", 0, "missing")}


def test_record_states_its_length(spark):
    row = spark.range(1).select(warc_record(F.lit("http://x.example/"), F.lit("née"), F.lit(7)).alias("r")).first()
    head, body = bytes(row.r).split(b"\r\n\r\n", 1)
    assert head.startswith(b"WARC/1.0\r\n") and b"Content-Length: 4" in head and body == "née\r\n\r\n".encode()
