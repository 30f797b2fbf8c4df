"""The corpus pipeline: its stages keep clean documents and their columns."""

import corpus_pipeline
from larder.catalog import read_table


def test_stages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = read_table(spark, folder, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
    assert before / 2 < docs.count() < before
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == docs.count()
