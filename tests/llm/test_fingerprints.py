import random
from hashlib import sha256
from itertools import combinations

from marketlens.llm.fingerprints import WordHashes, compare_with_edits, fingerprint, likeness


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_is_near_the_share_of_common_shingles():
    made, known = random.Random(4), WordHashes()
    errors = []
    for changes in [0, 3, 10, 30, 100, 400] * 5:
        words = [str(made.randrange(10**6)) for _ in range(made.choice([60, 400, 3000]))]
        other = list(words)
        for _ in range(changes):
            other[made.randrange(len(other))] = "new"
        one, two = " ".join(words), " ".join(other)
        true = len(shingles(one) & shingles(two)) / len(shingles(one) | shingles(two))
        errors.append(likeness(fingerprint(one, known), fingerprint(two, known)) - true)
    assert max(map(abs, errors)) < 0.15 and abs(sum(errors) / len(errors)) < 0.02


def test_different_short_texts_are_told_apart():
    known = WordHashes()
    for n_words in range(1, 9):
        prints = [fingerprint(" ".join(f"w{n_words}-{i}-{k}" for k in range(n_words)), known) for i in range(80)]
        assert max(likeness(one, other) for one, other in combinations(prints, 2)) < 0.1


def test_every_document_meets_the_next(make_docs):
    made = random.Random(6)
    rows = [(i * 3, " ".join(made.choices("one two three four five six".split(), k=made.randrange(40)))) for i in range(60)]
    rows += [(500, None), (501, ""), (502, "né" * 60_000)]
    found = {r.doc_id: r for r in compare_with_edits(make_docs(rows)).collect()}
    assert len(found) == len(rows)
    known = WordHashes()
    for (i, text), (_, following) in zip(rows, [*rows[1:], rows[0]]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        prints = [fingerprint(t, known) for t in (text, edited, following)]
        row = found[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == tuple(prints[:2])
        assert (row.near_edited, row.near_next) == (likeness(*prints[:2]), likeness(prints[0], prints[2]))


def test_odd_tables(make_docs):
    assert compare_with_edits(make_docs([])).count() == 0
    only = compare_with_edits(make_docs([(None, "a b c d")])).first()
    assert only.near_next == 1 and only.n_chars == 7
    twins = compare_with_edits(make_docs([(1, "a b"), (1, "a b"), (1, "c d e")])).collect()
    assert len(twins) == 3
