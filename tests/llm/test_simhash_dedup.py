import random
from itertools import combinations

import xxhash

from marketlens.llm.components import component_roots
from marketlens.llm.simhash_dedup import drop_near_duplicates, fingerprint_links, near_duplicates, simhash


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_components(prints, distance):
    """Smallest id reachable for each (id, fingerprint), by comparing all pairs."""
    found = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for (a, x), (b, y) in combinations(prints, 2):
            if (x ^ y).bit_count() <= distance and found[a] != found[b]:
                found[a] = found[b] = min(found[a], found[b])
                changed = True
    return found


def test_fingerprint_follows_its_definition():
    for text in ["", " \t\n", "One", "one TWO", "Élan Vital ÉTÉ", "a b c d e f g a b c\x0bd\x1ce", "word " * 500]:
        assert simhash(text.encode()) == plain_simhash(text)


def test_links_are_those_of_all_pairs(spark):
    made = random.Random(3)
    centres = [made.getrandbits(64) for _ in range(12)] + [0, 2**64 - 1]
    prints = set(centres)
    for centre in centres:
        for _ in range(25):
            prints.add(centre ^ sum(1 << b for b in made.sample(range(64), made.randrange(4))))
    signed = [(p - 2**64 if p >> 63 else p,) for p in prints]
    links = fingerprint_links(spark.createDataFrame(signed, "fingerprint bigint")).collect()
    expected = {frozenset(x) for x in combinations(prints, 2) if (x[0] ^ x[1]).bit_count() <= 2}
    assert {frozenset(x % 2**64 for x in r) for r in links} == expected


def test_near_copies_share_a_component(make_docs):
    made = random.Random(5)
    base = [made.choice("abcdefghij") * made.randrange(1, 9) for _ in range(3000)]
    rows = [(i, " ".join(w if made.random() > 0.0005 else "other" for w in base)) for i in range(10, 25)]
    rows += [(1, None), (2, ""), (3, "\n"), (4, "quite different"), (5, "Quite DIFFERENT"), (6, "alone")]
    prints = [(i, plain_simhash(t or "")) for i, t in rows]
    expected = plain_components(prints, 2)
    found = near_duplicates(make_docs(rows)).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {(i, f"{p:016x}", expected[i]) for i, p in prints}
    left = drop_near_duplicates(make_docs([*rows, (6, "alone"), (None, "alone")]))
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(expected.values()))


def test_empty_table(make_docs):
    assert near_duplicates(make_docs([])).count() == 0
    assert drop_near_duplicates(make_docs([])).count() == 0


def test_components_of_long_paths(spark):
    path = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 102), (102, 100), (7, 7), (None, 3)]
    roots = component_roots(spark.createDataFrame(path, "a bigint, b bigint").repartition(4)).collect()
    assert {tuple(r) for r in roots} == {(i, 0) for i in range(61)} | {(i, 100) for i in (100, 101, 102)}
    assert len(roots) == 64
