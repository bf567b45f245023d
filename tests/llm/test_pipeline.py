"""The corpus pipeline over the smallest tables, and what its stages decide."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, corpus_pipeline.stored(stage(spark, kept, small), "stage")
        assert kept.columns == docs.columns and kept.count() <= before.count(), name
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept, small)
    assert tokens.count() == kept.count() > docs.count() / 2
    found = corpus_pipeline.near_duplicates(kept.select("doc_id", "text"))
    assert found.where("n_shingles > 0").groupBy("component_id").count().where(F.col("count") > 1).isEmpty()
    assert corpus_pipeline.drop_near_duplicates(spark, docs.union(docs.limit(20)), small).count() == corpus_pipeline.drop_near_duplicates(spark, docs, small).count()


def test_contaminated_rows_leave_others_with_their_id(spark, small):
    item = spark.read.parquet(f"{small}/benchmark.parquet").where("text is not null").first().text
    rows = [(None, f"before {item} after"), (None, "a clean text without an id"), (7, item), (7, "a clean text with a repeated id"), (8, None)]
    kept = corpus_pipeline.drop_contaminated(spark, spark.createDataFrame(rows, "doc_id long, text string"), small)
    assert {(r.doc_id, r.text) for r in kept.collect()} == {rows[1], rows[3], rows[4]}
