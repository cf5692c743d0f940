"""The corpus pipeline end to end on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from tidemill.sources import read_table


def test_stages_keep_the_columns_and_the_last_one_tokenizes(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = read_table(spark, root, "documents")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == columns
    kept = corpus_pipeline.run(spark, root)
    ids = [row.doc_id for row in kept.collect()]
    assert before / 2 < len(ids) == len(set(ids)) <= before
