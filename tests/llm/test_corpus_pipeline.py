"""The pipeline from documents to packed sequences."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_passes_on_documents(spark, odd_dir):
    docs = corpus_pipeline.table(spark, odd_dir, "documents")
    before, columns = docs.count(), docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns
        assert 0.7 * before < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.pack_sequences(spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == before


def test_each_stage_takes_out_what_it_is_for(spark, sf_dir):
    # Made up for the test: a clean document of the table with copies, a foreign text, a toxic document, and a passage that two hold.
    given = corpus_pipeline.table(spark, sf_dir, "documents")
    labels = corpus_pipeline.table(spark, sf_dir, "labels")
    known = given.join(labels, "doc_id").where("quality = 1 and length(text) between 1500 and 6000").orderBy("doc_id")
    clean = [r.text for r in known.where("toxic = 0 and lang = 'en'").select("text").limit(3).collect()]
    toxic = known.where("toxic = 1").first().text
    passage = " ".join(clean[2].split()[:40])
    foreign = "这是一段没有学过的语言写成的文字。 " * 40
    rows = {1: clean[0], 2: clean[0] + " end", 3: toxic, 4: foreign, 5: passage, 6: clean[1] + " " + passage}
    held = [(i, text, "en", "web", len(text)) for i, text in rows.items()]
    docs = spark.createDataFrame([*held, held[0], (None, clean[2][::-1], None, None, None), (None, clean[2][::-1], None, None, None)],
                                 given.select("doc_id", "text", "lang", "source", "n_chars").schema)

    def ids(df):
        return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: i or 0)

    assert 3 not in (left := ids(corpus_pipeline.drop_toxic(spark, docs, sf_dir))) and {1, 2, 5, 6} <= set(left)
    assert 4 not in (left := ids(corpus_pipeline.drop_unknown_language(spark, docs, sf_dir))) and {1, 2, 5, 6} <= set(left)
    assert ids(corpus_pipeline.drop_near_copies(spark, docs, sf_dir)) == [None, 1, 3, 4, 5, 6]
    cut = {r.doc_id: r.text for r in corpus_pipeline.cut_repeats(spark, docs.where("doc_id in (5, 6)"), sf_dir).collect()}
    assert cut[5] == passage and passage not in cut[6] and cut[6].split() == clean[1].split()
