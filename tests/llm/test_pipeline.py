"""The corpus pipeline, stage by stage."""

import corpus_pipeline


def test_stages_take_effect(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(spark, stage(spark, docs, sf0001), "test")
        sizes.append(docs.count())
        assert docs.columns == columns, name
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] > 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert tokens.columns == [*columns, "token_ids"] and tokens.count() == sizes[4]


def test_odd_rows_pass_every_stage(spark, odd, sf0001):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for rows in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, rows, odd).write.format("noop").mode("overwrite").save()
