"""Small tables of made-up documents, odd rows included."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, fingerprint string"


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text) or longer tuples; an extra column has an operator's own name."""

    def make(rows):
        rows = [(*row, *(None, "made up", "extra")[len(row) - 2 :]) for row in rows]
        return spark.createDataFrame(rows, DOCUMENTS).repartition(3)

    return make
