"""The whole pipeline over a small table, stage by stage."""

import os

import corpus_pipeline
from lakeload.llm.common import documents


def test_stages_keep_the_columns_and_run_in_order(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    docs = documents(spark, data_dir).selectExpr("*", "'clash' as label", "1 as `a.b`", "2 as rate")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0


def test_pipeline_packs_what_is_left(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert packed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 2048").count() == 0
    assert packed.filter("length(ids) = 4 * length").count() == packed.count() > 0
