import random

import corpus_pipeline
from tests.llm.samples import ODD_TEXTS, documents, sentence


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    rng = random.Random(6)
    clean = [sentence(rng, 80) for _ in range(12)]
    item = sentence(rng, 30)
    # The mail address is made up for the test.
    texts = clean + [clean[0], clean[1] + " end", sentence(rng, 60) + " " + item, sentence(rng, 60) + " me@example.org", *ODD_TEXTS]
    docs = documents(spark, texts)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = docs.unionByName(docs.where("doc_id = 3"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    rows = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert docs.count() == len(rows) and sorted(rows) == [*range(12), 15]
    assert rows[15].endswith(" <EMAIL>")
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert sorted(r["doc_id"] for r in packed.select("doc_id").distinct().collect()) == sorted(rows)
