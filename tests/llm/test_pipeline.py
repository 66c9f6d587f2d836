"""The whole pipeline over a small documents table."""

import random

import corpus_pipeline


def test_run_drops_copies_and_toxic_texts_and_packs_the_rest(documents, spark, tmp_path):
    draw = random.Random(12)
    words = [f"w{i}" for i in range(600)]
    texts, marks = [], []
    for i in range(200):  # made-up texts; toxic ones are marked by a made-up word
        toxic = i % 5 == 0
        text = draw.choices(words, k=draw.randrange(40, 90))
        texts.append(" ".join(text[:20] + ["badword"] * toxic + text[20:]))
        marks.append((i, int(toxic), 1))
    texts += texts[1:30]
    documents(texts).select("doc_id", "text", "lang", "source", "n_chars").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(marks, "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    used = {r.doc_id for r in packed}
    assert used and all(i < 200 for i in used)
    assert sum(i % 5 == 0 for i in used) <= 4 and len(used) >= 120
