"""The stages take effect one after the other and survive odd and missing rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from tenderlens.llm.tables import read_table


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_every_stage_keeps_the_columns_and_drops_rows(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    docs = read_table(spark, folder, "documents")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns, name
        assert 0.8 * rows < docs.count() <= rows, name
        rows = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_no_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_table(spark, folder, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
