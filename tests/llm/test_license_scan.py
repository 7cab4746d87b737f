import random
import re

from marketlens.llm.license_scan import NOTICES, PHRASES, LicenseScanner, SuffixAutomaton, find_licenses, split_words


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_phrases(text, phrases):
    words = plain_words(text)
    found = [(label, i, p.split()) for i in range(len(words)) for p, label in phrases.items()]
    return sorted((label, i, i + len(p)) for label, i, p in found if words[i : i + len(p)] == p)


def test_automaton_knows_where_every_sequence_ends():
    rng = random.Random(3)
    for _ in range(60):
        templates = [[rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 12))] for _ in range(4)]
        automaton = SuffixAutomaton()
        for number, words in enumerate(templates):
            automaton.add(number, words)
        automaton.finish()
        sequences = {tuple(w[i:j]) for w in templates for i in range(len(w)) for j in range(i + 1, len(w) + 1)}
        for sequence in sequences:
            state = 0
            for word in sequence:
                state = automaton.next[state][word]
            ends = {
                n: [e for e in range(len(sequence), len(w) + 1) if tuple(w[e - len(sequence) : e]) == sequence]
                for n, w in enumerate(templates)
            }
            assert automaton.ends[state] == {n: e for n, e in ends.items() if e}


def test_phrases_are_found_wherever_they_stand():
    rng = random.Random(4)
    phrases = {"a b": "one", "b a b": "two", "a": "three", "b b a": "four", "c a b a": "five"}
    scanner = LicenseScanner(phrases, {"a b a b c a b b a c": "notice"})
    for _ in range(200):
        text = " ".join(rng.choices("abcd", k=rng.randint(0, 40)))
        n_words, spans = scanner.scan(text)
        assert n_words == len(text.split())
        assert [s[:3] for s in spans if s[4]] == plain_phrases(text, phrases)


def test_long_texts_are_split_between_words(monkeypatch):
    text = "The MIT-License; é½x " * 500
    whole = [w for part in split_words(text) for w in part]
    monkeypatch.setattr("marketlens.llm.license_scan.SLICE_BYTES", 7)
    assert [w for part in split_words(text) for w in part] == whole == [w.encode() for w in plain_words(text)]
    assert LicenseScanner(PHRASES, NOTICES).scan(text)[1][-1][:3] == ("mit", 1997, 1999)


def test_notices_are_found_with_changes_and_apart_from_other_text():
    scanner = LicenseScanner(PHRASES, NOTICES)
    for notice, label in NOTICES.items():
        words = notice.split()
        changed = " ".join(["before this"] * 3 + words[: len(words) // 2] + ["(changed here)"] + words[len(words) // 2 :] + ["and after"])
        for text in (notice, notice.upper().replace(" ", "\n * "), changed if len(words) > 12 else notice):
            assert label in {s[0] for s in scanner.scan(text)[1]}, text
        assert [s[0] for s in scanner.scan(notice)[1] if not s[4]] == [label]
    plain = "We may use, copy and modify the work, subject to the following conditions: the above copyright notice stays in all copies."
    assert scanner.scan(plain)[1] == []


def test_odd_rows(make_docs):
    rows = [(1, None), (2, ""), (3, "GNU general  public-LICENSE, gnu"), (3, "GNU general  public-LICENSE, gnu"), (None, "cc by" + " x" * 200_000 + " CC by")]
    found = find_licenses(make_docs(rows)).select("doc.doc_id", "n_words", "spans").collect()
    assert sorted((str(r.doc_id), r.n_words, [(s.label, s.start, s.end) for s in r.spans]) for r in found) == [
        ("1", 0, []), ("2", 0, []), ("3", 5, [("gpl", 0, 4)]), ("3", 5, [("gpl", 0, 4)]),
        ("None", 200_004, [("cc-by", 0, 2), ("cc-by", 200_002, 200_004)]),
    ]
    assert find_licenses(make_docs([])).count() == 0
