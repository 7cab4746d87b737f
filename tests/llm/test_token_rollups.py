import pytest

from marketlens.llm.queries import document_token_totals, document_tokens
from marketlens.llm.token_rollups import apply_batch, deleted, inserted, revised, totals
from marketlens.storage import new_output_dir


@pytest.fixture
def counts(spark):
    return lambda *rows: spark.createDataFrame(rows, "source string, lang string, tokenizer string, n_tokens bigint, docs string")


def test_totals_follow_signed_changes(spark, counts):
    table = new_output_dir(spark, "test-rollup")
    a, b, c = ("web", "en", "v1", 10, "x"), ("web", "en", "v1", 7, "x"), (None, None, "v1", None, "x")
    assert apply_batch(spark, table, "1", inserted(counts(a, b, b, c)))
    assert not apply_batch(spark, table, "1", inserted(counts(a, b, b, c)))  # a rerun
    assert apply_batch(spark, table, "2", deleted(counts(b)))
    assert apply_batch(spark, table, "3", revised(counts(a), counts(("web", "en", "v2", 12, "x"))))
    assert apply_batch(spark, table, "4", inserted(counts(a).limit(0)))
    assert {tuple(r) for r in totals(spark, table).collect()} == {("web", "en", "v1", 1, 7), ("web", "en", "v2", 1, 12), (None, None, "v1", 1, 0)}
    apply_batch(spark, table, "5", deleted(counts(b, c)))
    assert [tuple(r) for r in totals(spark, table).collect()] == [("web", "en", "v2", 1, 12)]


def test_document_totals_cover_copies_too(spark, make_docs, tmp_path):
    make_docs([(1, "one two-three"), (2, "one two-three"), (2, "one two-three"), (3, "four"), (4, None), (5, "")]).write.parquet(f"{tmp_path}/documents.parquet")
    n_tokens = sum(r.n_tokens for r in document_tokens(spark, str(tmp_path)).collect())
    found = {r.tokenizer: (r.n_docs, r.n_tokens) for r in document_token_totals(spark, str(tmp_path)).collect()}
    assert found == {"byte_bpe_multi_50k": (6, n_tokens), "words-2": (6, 10)}
