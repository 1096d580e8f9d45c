from __future__ import annotations

import os

import pytest

import corpus_pipeline
from logrill.session import materialize

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def labels(spark, tmp_path_factory) -> str:
    """A folder whose table of labels has no rows."""
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("kind", ["docs", "repeated_docs", "no_docs"])
def test_stages_take_odd_rows(spark, request, labels, kind):
    docs = request.getfixturevalue(kind)
    columns = docs.columns
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, labels), "stage")
        assert docs.columns == columns
        if "mix" not in name:
            assert docs.count() <= before
        if "exact" in name:
            assert docs.count() == docs.select("text").distinct().count()
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, labels)
    assert packed.where("piece = 0").count() == before
