import random

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_pass_documents_on(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet")
    columns = docs.columns
    for _, step in corpus_pipeline.STAGES[:-1]:
        docs = step(spark, docs, source)
        assert docs.columns == columns
    result = corpus_pipeline.run(spark, source)
    assert result.columns == ["doc_id", "ids"] and result.count() == docs.count()


def test_columns_of_any_name_pass_the_stages(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    names = ["_score", "_copy", "_copies", "_doc_id", "_source", "score", "row", "rank", "digest", "salt", "id"]
    docs = spark.read.parquet(f"{source}/documents.parquet").limit(60)
    docs = docs.select("*", *[F.concat(F.lit(f"{name} "), "doc_id").alias(name) for name in names])
    for title, step in corpus_pipeline.STAGES[:-1]:
        left = step(spark, docs, source)
        assert left.columns == docs.columns, title
        rows = left.collect()
        assert rows and all(r[name] == f"{name} {r['doc_id']}" for r in rows for name in names), title


def test_one_document_of_each_kind_survives(spark, data_dir):
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("aeioulnrst", k=6)) for _ in range(60)) for _ in range(3)]
    near = texts[1] + " more"
    rows = [(1, texts[0]), (2, texts[0]), (3, texts[1]), (4, near), (5, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'en' AS lang", "'s' AS source", "length(text) AS n_chars")
    stages = dict(corpus_pipeline.STAGES)
    once = stages["exact copies"](spark, docs, "")
    assert sorted(r.doc_id for r in once.collect()) == [2, 3, 4, 5]
    left = sorted(r.doc_id for r in stages["near duplicates"](spark, once, "").collect())
    assert len(left) == 3 and {2, 5} < set(left)
