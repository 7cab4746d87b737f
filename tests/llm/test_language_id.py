from collections import Counter

from marketlens.llm.language_id import ProfileMatcher, count_ngrams, drop_unidentified, identify_languages, learn_profiles, unpack
from marketlens.llm.queries import held_out

SAMPLES = {
    "en": "The weather was fine and they walked along the river with the dog that had followed them home",
    "de": "Das Wetter war schön und sie gingen mit dem Hund der ihnen nach Hause gefolgt war am Fluss entlang",
}


def labelled(make_docs):
    return make_docs([(i, text, lang) for i, (lang, text) in enumerate(SAMPLES.items())] + [(8, None, "fr"), (9, "sans langue", None)])


def test_ngram_counts():
    words = ["été", "a", "été", "\U00010400b"]  # lower-cased, the last one starts with another character
    padded = [f" {word.lower()} " for word in words]
    wanted = Counter(w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1) if w[i : i + n] != " ")
    ngrams, counts = count_ngrams("Été, a 12 été-\U00010400b!")
    assert dict(zip(map(unpack, ngrams.tolist()), counts.tolist())) == wanted


def test_profiles_and_distance(make_docs):
    profiles = learn_profiles(labelled(make_docs))
    assert set(profiles) == set(SAMPLES)
    matcher = ProfileMatcher(profiles)
    assert matcher(SAMPLES["en"])[0] == "en" and matcher(SAMPLES["de"])[0] == "de"
    assert matcher("and then the dog went with them")[0] == "en"
    assert matcher("und der Hund ging mit ihnen nach Hause")[0] == "de"
    hand_made = ProfileMatcher({"x": ["a", "b"], "y": ["b", "a"]})
    assert hand_made("a a b")[0] == "x" and hand_made("b b a")[0] == "y"
    assert hand_made("q")[0] == "x" and hand_made("q")[1] == 0  # a tie


def test_copies_of_a_text_count_once(make_docs):
    texts = [(i, f"{word} dog", "en") for i, word in enumerate(["river", "house", "along"])]
    copies = [(i, "zzz qqq", "en") for i in range(10, 60)]
    assert learn_profiles(make_docs(texts + copies)) == learn_profiles(make_docs(texts + copies[:1]))
    few = [(i, SAMPLES["de"], "de") for i in range(50)]
    assert set(learn_profiles(make_docs(few), rows_per_language=1)) == {"de"}  # one text, however often it stands there


def test_odd_rows(make_docs):
    profiles = learn_profiles(labelled(make_docs))
    docs = make_docs([(1, None), (2, ""), (3, "12 %% ²"), (4, "THE DOG " * 20_000), (4, "THE DOG " * 20_000), (None, "und")])
    found = {(r.doc.doc_id, r.lang_pred, r.score == 0) for r in identify_languages(docs, profiles).collect()}
    assert found == {(1, "und", True), (2, "und", True), (3, "und", True), (4, "en", False), (None, "de", False)}
    left = drop_unidentified(docs, profiles)
    assert left.columns == docs.columns and left.count() == 3
    assert sorted(map(str, drop_unidentified(docs, {}).collect())) == sorted(map(str, left.collect()))
    assert learn_profiles(make_docs([])) == {}
    assert {r.lang_pred for r in identify_languages(docs, {}).collect()} == {"und"}


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    profiles = learn_profiles(docs.where(~held_out()))
    found = identify_languages(docs.where(held_out()), profiles).where("doc.lang is not null").collect()
    assert len(found) > 20 and sum(r.lang_pred == r.doc.lang for r in found) >= 0.98 * len(found)
