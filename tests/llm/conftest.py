"""Small tables for the text operators; all texts in these tests are made up."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, score string, id string"


@pytest.fixture()
def documents(spark):
    """Makes a documents table from texts; its further columns have names that the operators use themselves."""

    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame([(i, t, "kept", None) for i, t in zip(ids, texts)], SCHEMA).repartition(3)

    return make
