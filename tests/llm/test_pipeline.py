"""The stages from raw documents to packed sequences, over made-up documents."""

import corpus_pipeline
from tests.llm.rows import documents, prose
from txnflow.llm.tables import stored


def test_whole_pipeline(spark, tmp_path):
    passage = prose(900, 20)
    footer = "the same footer stands on every site"
    texts = [f"{prose(n, 120)}\n{footer}" for n in range(30)]
    texts += [texts[3]] * 5 + [f"{prose(40, 100)} {passage}", f"{prose(41, 900)} {passage}", "short", None, ""]
    docs = documents(spark, texts, sources=[f"s{n % 15}" for n in range(len(texts))])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(n, 1, 0) for n in range(37)] + [(n, 0, 0) for n in range(37, 40)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    packed = stored(corpus_pipeline.run(spark, str(tmp_path)), "packed").collect()
    assert {r.doc_id for r in packed} == {*range(30), 36}
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048

    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert [n for n, text in kept.items() if footer in text] == [0]
    assert kept[36] == f"{prose(41, 900)} "
