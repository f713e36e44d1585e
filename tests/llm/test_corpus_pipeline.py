"""The stages of the corpus pipeline on small documents."""

import corpus_pipeline
from quarry.llm import mixing
from tests.llm.samples import documents, texts


def test_stages_keep_the_columns_and_take_effect(spark, tmp_path):
    root = str(tmp_path)
    docs = documents(spark, texts(10, 90))
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    counts = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, root).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
        assert docs.columns == corpus_pipeline.COLUMNS
        counts.append(docs.count())
    assert counts[0] == 98 > counts[1]
    assert corpus_pipeline.run(spark, root).count() > 0


def test_mixed_documents_follow_the_schedule(spark, tmp_path):
    # Each document fills one slot; the sources should give 10, 20 and 30 of them.
    rows = [(i, "word " * mixing.BLOCK_WORDS, "en", "abc"[i % 3], 5 * mixing.BLOCK_WORDS) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = [r.source for r in corpus_pipeline.mix_sources(spark, docs, str(tmp_path)).collect()]
    left, expected = {"a": 10, "b": 20, "c": 30}, []
    for k in range(60):
        point = (k + 0.5) * mixing.GOLDEN % 1
        source = "a" if point < 1 / 6 else "b" if point < 1 / 2 else "c"
        if left[source]:
            left[source] -= 1
            expected.append(source)
    assert len(got) == 60 and len(expected) > 55
    assert got[:len(expected)] == expected


def test_repeated_rows_are_packed_once(spark, tmp_path):
    # Two texts share the id 1; one row is there three times.
    rows = [(1, " ".join(f"{a}{i}" for i in range(80)), "en", "s", 300) for a in "aab"]
    rows += [rows[0], (2, " ".join(f"c{i}" for i in range(80)), "en", "s", 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    left = corpus_pipeline.one_of_each_group(spark, docs, str(tmp_path))
    assert sorted((r.doc_id, r.text[0]) for r in left.collect()) == [(1, "a"), (1, "b"), (2, "c")]
    mixed = corpus_pipeline.mix_sources(spark, left, str(tmp_path))
    assert sorted((r.doc_id, r.text[0]) for r in mixed.collect()) == [(1, "a"), (1, "b"), (2, "c")]
