"""Stages of the corpus pipeline on a few texts made up for the test."""

import random

import corpus_pipeline as pipeline


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(["river", "stone", "walks", "under", "bright", "morning", "carries", "letters", "to",
                                "the", "old", "harbour", "where", "ships", "wait", "for", "wind"]) for _ in range(n))


def test_stages_drop_what_they_find_and_keep_the_rest(spark, tmp_path):
    spark.createDataFrame([(1, prose(900, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    near = prose(1).split()
    near[30] = "lantern"
    texts = [prose(1), " ".join(near), prose(2), None, "12 34 !!", prose(3) + " " + prose(900, 30), prose(4), "", prose(2)]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in pipeline.STAGES[:4]:
        docs = pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        kept[name] = {r["doc_id"] for r in docs.collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert kept["language"] == {0, 1, 2, 5, 6, 8}
    assert kept["decontamination"] == {0, 2, 6}
    assert 5 in kept["near_duplicates"] and 8 not in kept["near_duplicates"]
