"""The corpus pipeline on a small corpus made up for the test."""

import random

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, scratch_dir):
    rng = random.Random(6)
    words = {"en": "the and of to in that with from this have".split(), "de": "der die und das nicht mit ein auf dem sich".split()}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) + rng.choice("abcdefgh") * rng.randint(0, 2) for _ in range(n))
    rows = [(i, text(lang, 80), lang, "web", 0, "x") for i, lang in enumerate(["en", "de"] * 60)]
    key = "AKIA" + "ABCDEFGHIJKLMNOP"  # made up, not a credential
    rows += [(200, rows[0][1], "en", "web", 0, "x"), (201, f"{text('en', 60)} {key} {text('en', 20)}", "en", "web", 0, "x")]
    rows += [(202, None, None, None, None, None), (203, "12 34", "en", "web", 5, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, scratch_dir).collect(), docs.schema)
        assert {r.doc_id for r in docs.collect()} >= {*range(1, 120), 201}, name
    assert {r.doc_id for r in docs.collect()} == {*range(0, 120), 201}
    assert docs.where(f"contains(text, '{key}')").isEmpty()
    packed = corpus_pipeline.run(spark, scratch_dir)
    assert {r.doc_id for r in packed.collect()} == {*range(0, 120), 201}
