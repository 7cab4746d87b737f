"""The stages one after the other, on a small made-up table with odd rows."""

import corpus_pipeline
from marketlens.llm import language_id
from marketlens.storage import new_output_dir

WORDS = {
    "en": "the cat and the dog went out with their friends when that rain had stopped on this morning near the old house".split(),
    "de": "der hund und die katze sind mit ihren freunden nach draussen gegangen als der regen an diesem morgen aufgehört hatte".split(),
}


def text(lang, n):
    words = WORDS[lang]
    return " ".join(words[(i * (n + 2) + n) % len(words)] + str(n) * (i % 9 == 0) for i in range(60))


ROWS = [(i, text("en" if i % 2 else "de", i), "en" if i % 2 else "de", f"s{i % 3}", i) for i in range(30)]
ODD = [
    (100, ROWS[1][1], "en", "s0", 1), (101, ROWS[1][1], "en", "s0", 1), (101, ROWS[1][1], "en", "s0", 1),  # copies and a repeated row
    (102, None, "en", "s0", 0), (103, "", None, None, 0), (104, "12 345 !", "en", "s1", 8),  # no letter
    (105, text("de", 77), None, None, 5), (106, text("en", 78), "de", "s1", 5),  # a missing and a wrong label
    (107, text("en", 79) * 300, "en", "s1", 5),
]


def write(spark, rows):
    folder = new_output_dir(spark, "test-documents")
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    table.repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder


def stage_results(spark, folder):
    docs, results = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        path = new_output_dir(spark, "test-stage")
        stage(spark, docs, folder).write.parquet(path)
        results.append(docs := spark.read.parquet(path))
    return results


def test_every_stage_takes_effect(spark):
    folder = write(spark, ROWS + ODD)
    found, single, apart, mixed, tokens = stage_results(spark, folder)
    assert all(stage.columns == ["doc_id", "text", "lang", "source", "n_chars"] for stage in (found, single, apart, mixed))
    langs = {r.doc_id: r.lang for r in found.collect()}
    assert set(langs) == {r[0] for r in ROWS + ODD} - {102, 103, 104}
    assert (langs[105], langs[106]) == ("de", "en") and all(langs[i] == lang for i, _, lang, _, _ in ROWS)
    assert sorted(r.doc_id for r in single.collect()) == sorted(set(langs) - {1, 100})
    assert {r.doc_id for r in apart.collect()} <= {r.doc_id for r in single.collect()}
    kept = {r.doc_id: r.text for r in apart.collect()}
    assert all(kept[r.doc_id] == r.text for r in mixed.collect())
    assert tokens.count() == mixed.count() > 0
    assert corpus_pipeline.run(spark, folder).count() == tokens.count()


def test_other_profiles_give_other_languages(spark, monkeypatch):
    folder = write(spark, ROWS)
    plain = language_id.learn_profiles
    monkeypatch.setattr(language_id, "learn_profiles", lambda docs: {{"en": "de", "de": "en"}[k]: v for k, v in plain(docs).items()})
    found = corpus_pipeline.identify_language(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert {r.doc_id: r.lang for r in found.collect()} == {i: "de" if lang == "en" else "en" for i, _, lang, _, _ in ROWS}


def test_an_empty_table_gives_an_empty_result(spark):
    assert corpus_pipeline.run(spark, write(spark, [])).count() == 0
