import random
from collections import Counter

import pytest

from marketlens.llm.substring_dedup import remove_repeats


def plain(rows, window):
    """Remove repeats by counting every window of every text."""
    split = [(t or "").encode().split() for _, t in rows]
    starts = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    result = []
    for (doc_id, _), words in zip(rows, split):
        gone = {
            i + n for i in range(len(words) - window + 1) if starts[tuple(words[i : i + window])] > 1 for n in range(window)
        }
        kept = b" ".join(w for n, w in enumerate(words) if n not in gone).decode()
        result.append((str(doc_id), len(words), len(gone), kept))
    return sorted(result)


def corpus():
    made = random.Random(8)
    draw = lambda n: [str(made.randrange(5000)) for _ in range(n)]
    passages = [draw(n) for n in (34, 35, 36, 60, 200)]
    rows = []
    for i in range(60):
        words = draw(made.randrange(80))
        for passage in made.sample(passages, made.randrange(3)):
            cut = made.randrange(6)
            words += passage[cut:] + draw(made.randrange(30))
        rows.append((i, " ".join(words)))
    rows += [(100, None), (101, ""), (102, "same " * 35), (103, "same " * 36), (104, "ab ba " * 40), (105, "x" * 100_000), (106, rows[7][1]), (7, rows[7][1])]
    rows += [(None, rows[3][1]), (107, "é\x1cü " * 20 + " ".join(draw(40)))]
    return rows


@pytest.mark.parametrize("group_blocks", [100_000, 3])
def test_equals_counting_every_window(make_docs, group_blocks):
    rows = corpus()
    found = remove_repeats(make_docs(rows), group_blocks=group_blocks).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in found) == plain(rows, 35)


def test_other_windows_and_empty_table(make_docs):
    rows = [(1, "a b c d e f"), (2, "x b c d y"), (3, "b c"), (4, "a a a")]
    for window in (2, 3, 9):
        found = remove_repeats(make_docs(rows), window=window).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_removed, r.kept) for r in found) == plain(rows, window)
    assert remove_repeats(make_docs([])).count() == 0
