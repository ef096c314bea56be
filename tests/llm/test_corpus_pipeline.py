"""The corpus pipeline over a small data set written by the test."""

from __future__ import annotations

from small_documents import make_docs

import corpus_pipeline


def test_each_stage_takes_out_its_own(spark, words, scratch_dir):
    # Made-up insults stand for toxic language.
    toxic = [f"{words(50)} you blarghead snotface {words(30)}" for _ in range(60)]
    clean = [words(90) for _ in range(200)]
    question = words(20)
    notice = words(25)
    special = [clean[0], f"{words(40)} {question} {words(40)}", f"{words(60)}\n{notice}", f"{words(60)}\n{notice}", None, None]
    docs = make_docs(spark, toxic + clean + special)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(n, int(n <= 60), 1) for n in range(1, 261)], "doc_id bigint, toxic int, quality int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    assert set(range(61, 261)) | {263, 264} <= set(rows)
    assert not set(rows) & {*range(1, 61), 262}
    assert rows[261].token_ids == []  # a copy has no line left; one such document stays
    assert all(r.decodes_to_text for r in rows.values() if r.n_chars)
    assert len(rows[263].token_ids) > len(rows[264].token_ids)
