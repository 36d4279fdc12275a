"""The stages one after the other on a small corpus."""

import corpus_pipeline


def test_stages_keep_the_columns_and_reach_token_ids(spark, docs, corpus, tmp_path):
    docs.coalesce(2).write.parquet(str(tmp_path / "documents.parquet"))
    kept, counts = spark.read.parquet(str(tmp_path / "documents.parquet")), [len(corpus)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, kept, str(tmp_path))
        assert out.columns == docs.columns, name
        out.write.parquet(str(tmp_path / name))
        kept = spark.read.parquet(str(tmp_path / name))
        counts.append(kept.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] > 0
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.columns == ["doc_id", "n_tokens", "ids"] and tokens.count() == counts[-1]
