"""The whole pipeline on the smallest tables."""

import corpus_pipeline
from starmart.sources.tables import read_table


def test_stages_keep_the_columns_of_documents(spark, tables_dir):
    docs = read_table(spark, tables_dir, "documents")
    out = corpus_pipeline.run(spark, tables_dir)
    assert out.columns == [*docs.columns, "token_ids", "decoded"]
    assert 0 < out.select("doc_id").distinct().count() < docs.count()
    assert out.filter("text != decoded and not text like '%▁%'").count() == 0
