"""The whole pipeline on documents made up for the test."""

import random
from collections import defaultdict

import corpus_pipeline
from marquee.llm import secret_scan


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    words = "the sea was calm and a boat went home by night while old people sang of far lands".split()
    clean = [" ".join(random.Random(i).choices(words, k=150)) + "." for i in range(120)]
    near = clean[3].split()
    near[70] = "ship"
    junk = ["".join(random.Random(i).choices("#$%&*|@~^", k=600)) for i in range(15)]
    # a made-up credential
    texts = [*clean, clean[5].upper(), " ".join(near), *junk, clean[7][::-1][:0], None,
             "password = q7Rk2Lw9ZpX4vB8nT3mJ " + " ".join(random.Random(999).choices(words, k=300))]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    source = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .write.parquet(f"{source}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(80)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{source}/labels.parquet")

    packed = corpus_pipeline.run(spark, source).collect()
    kept = {r.doc_id for r in packed}
    assert not kept & set(range(122, 137))  # junk
    assert len(kept & {5, 120}) == 1 and len(kept & {3, 121}) == 1  # copies and near copies
    assert set(range(120)) - {3, 5} <= kept and len(texts) - 1 in kept
    places = defaultdict(list)
    for r in packed:
        places[r.sequence_id].append((r.offset, r.length))
    assert all(sum(n for _, n in pieces) == max(at + n for at, n in pieces) <= 2048 for pieces in places.values())


def test_every_stage_but_the_last_returns_documents(spark, tmp_path):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame([(1, "token = q7Rk2Lw9ZpX4vB8n", None, None, None)], schema)  # made up
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            found = stage(spark, table, str(tmp_path))
            assert found.columns == docs.columns and found.count() == table.count()
    clean = corpus_pipeline.remove_secrets(spark, docs, str(tmp_path)).first().text
    assert clean == secret_scan.REDACTED
