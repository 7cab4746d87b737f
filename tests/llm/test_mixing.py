import math

from pyspark.sql import functions as F

from marketlens.llm.mixing import fixed_weights, mix_sources, poisson_table, repetition_rates, source_sizes, tempered_weights


def test_poisson_table_follows_the_distribution(spark):
    for rate in (0.01, 1.0, 3.5, 900.0):
        table = spark.range(1).select(poisson_table(F.lit(rate)).alias("t")).first().t
        below = 0.0
        for k, value in enumerate(table):
            below += math.exp(-rate + k * math.log(rate) - math.lgamma(k + 1))
            assert abs(value - below) < 1e-9
        assert table[-1] > 1 - 1e-12


def test_mixture_reaches_its_weights(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("ten chars.").alias("text"), F.when(F.col("id") % 10 > 0, "big").otherwise("small").alias("source")
    )
    sizes = source_sizes(docs)
    rates = repetition_rates(sizes, fixed_weights(sizes, {"small": 1.0, "big": 1.0, "absent": 2.0}))
    assert {r.source: round(r.rate, 6) for r in rates.collect()} == {"small": 5.0, "big": round(5 / 9, 6)}
    mixture = mix_sources(docs, rates, seed=1)
    shares = {r.source: r["count"] for r in mixture.groupBy("doc.source").count().collect()}
    assert abs(shares["small"] - 15_000) < 500 and abs(shares["big"] - 15_000) < 500  # 4 standard deviations
    first = [r.doc.doc_id for r in mixture.limit(200).collect()]
    assert first != sorted(first)
    again = mix_sources(docs.repartition(7), rates, seed=1)
    assert mixture.exceptAll(again).count() == 0 and again.exceptAll(mixture).count() == 0


def test_odd_rows(make_docs):
    rows = [(1, None, None, "s"), (2, "", None, "s"), (3, "abc", None, None), (3, "abc", None, None), (None, "abcd", None, "t")]
    docs = make_docs(rows)
    sizes = source_sizes(docs)
    assert {(r.source, r.size) for r in sizes.collect()} == {("s", 0), (None, 6), ("t", 4)}
    rates = repetition_rates(sizes, tempered_weights(sizes), total=400)
    mixture = mix_sources(docs, rates).select("doc.*", "copy_no")
    assert {r.source for r in mixture.collect()} == {None, "t"}  # a source without characters has no share
    empty = make_docs([])
    assert mix_sources(empty, repetition_rates(source_sizes(empty), tempered_weights(source_sizes(empty)))).count() == 0
