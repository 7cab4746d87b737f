from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from marketlens.llm.dataset_manifest import build_manifest, folded_root, proof_digest, prove, row_digest

COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(leaves):
    """The root over some leaves and each leaf's siblings, level by level."""
    level, places, proofs = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        for proof, place in zip(proofs, places):
            run = level[place // 8 * 8 : place // 8 * 8 + 8]
            proof += run[: place % 8] + run[place % 8 + 1 :]
        level = [digest(*level[i : i + 8]) for i in range(0, len(level), 8)]
        places = [place // 8 for place in places]
    return level[0], proofs


def plain_manifest(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {}
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[name] = ordered, *plain_tree([leaf(r) for r in ordered])
    root, above = plain_tree([trees[name][1] for name in names])
    return sorted(
        (str(row[0]), leaf(row), subroot, root, digest(*proof, *above[names.index(name)]))
        for name, (ordered, subroot, proofs) in trees.items()
        for row, proof in zip(ordered, proofs)
    )


def found(docs):
    proofs = prove(build_manifest(docs, COLUMNS)).withColumn("proof", proof_digest(F.col("path")))
    assert proofs.where(folded_root(F.col("digest"), F.col("path")) != F.col("root")).count() == 0
    return sorted((str(r.id), r.digest, r.subroot, r.root, r.proof) for r in proofs.collect())


def test_trees_and_proofs_equal_a_plain_version(make_docs):
    rows = [(i, f"text {i} é", "en" if i % 5 else "de") for i in range(90)]
    rows += [(900, "alone", "fr"), (901, None, None), (None, "no id", "en"), (902, "", ""), (903, "x" * 100_000, "en")]
    rows += [(7, "text 7 é", "en")] * 20 + [(7, "another", "en")]  # repeated rows, and a repeated id
    rows += [(1000 + i, "a", f"group {i}") for i in range(12)]
    assert found(make_docs(rows)) == plain_manifest([(i, lang, text) for i, text, lang in rows])


def test_one_row_and_no_rows(make_docs):
    assert found(make_docs([(1, "only", "en")])) == [("1", leaf((1, "en", "only")), *[leaf((1, "en", "only"))] * 2, digest())]
    assert found(make_docs([])) == []


def test_a_changed_document_does_not_lead_to_the_root(make_docs):
    rows = [(i, f"Text {i}", "en") for i in range(20)]
    lowered = row_digest(F.col("doc_id"), F.col("lang"), F.lower("text"))
    manifest = build_manifest(make_docs(rows), COLUMNS, carry={"lowered": lowered})
    proofs = prove(manifest, manifest.groups.leaves.where("id IN (3, 17)").select("tree", "at", "id", "carried"))
    assert {r.id for r in proofs.collect()} == {3, 17}
    assert proofs.where(folded_root(F.col("carried.lowered"), F.col("path")) == F.col("root")).count() == 0
