"""Helpers for the corpus operators' tests. All texts in these tests are made up."""

from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table: texts by id, with columns that operators must leave alone."""

    def build(texts, **columns):
        rows = [(i, text, i, "extra") for i, text in texts]
        return spark.createDataFrame(rows, "doc_id bigint, text string, id int, start string")

    return build
