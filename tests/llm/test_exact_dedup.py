from collections import defaultdict
from hashlib import sha256

from marketlens.llm.exact_dedup import drop_exact_copies, exact_copies, repeated_fingerprints

ROWS = [(1, "one"), (2, "two"), (7, "one"), (3, ""), (4, None), (5, "Two"), (6, "one "), (9, "x" * 200_000), (8, "x" * 200_000)]


def test_largest_id_of_equal_texts_stays(make_docs):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[text or ""].append(doc_id)
    expected = {
        (i, max(groups[t or ""]), len(groups[t or ""]), i == max(groups[t or ""]), sha256((t or "").encode()).hexdigest())
        for i, t in ROWS
    }
    assert {tuple(r) for r in exact_copies(make_docs(ROWS)).collect()} == expected
    left = drop_exact_copies(make_docs(ROWS))
    assert left.columns == make_docs(ROWS).columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == sorted(r for r in ROWS if r[0] in {e[1] for e in expected})


def test_repeated_rows_and_missing_ids_leave_one_row(make_docs):
    rows = [(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")]
    report = exact_copies(make_docs(rows)).collect()
    assert sorted((str(r.doc_id), r.group_size, r.kept) for r in report) == [
        ("1", 3, False), ("1", 3, True), ("None", 2, False), ("None", 2, True), ("None", 3, False)
    ]
    assert sorted((r.text, r.doc_id) for r in drop_exact_copies(make_docs(rows)).collect()) == [("a", 1), ("b", None)]


def test_carried_columns_stay_with_their_document(make_docs):
    rows = [(1, "a", "en", "x"), (1, "a", None, "y"), (2, "b", "de", "z")]
    report = exact_copies(make_docs(rows), carry=("lang", "source", "fingerprint")).collect()
    assert sorted((r.doc_id, str(r.lang), r.source, r.fingerprint) for r in report) == [
        (1, "None", "y", "extra"), (1, "en", "x", "extra"), (2, "de", "z", "extra")
    ]
    assert sum(r.kept for r in report) == 2


def test_empty_table(make_docs):
    assert exact_copies(make_docs([])).count() == 0
    assert drop_exact_copies(make_docs([])).count() == 0


def test_filters_of_all_tasks_add_up(spark):
    values = [-(2**63), -1, 0, 2**63 - 1, 5, 5 << 52]
    table = spark.createDataFrame([(v,) for v in values[:4] for _ in range(2)] + [(v,) for v in values[4:]], "fingerprint bigint")
    assert {r.fingerprint for r in repeated_fingerprints(table.repartition(5)).collect()} == set(values[:4])
