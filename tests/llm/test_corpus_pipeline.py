"""The corpus pipeline over rows made up for the test: odd texts, and a table without rows."""

import random

import corpus_pipeline

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in ("a", "e", "ir", "on") for c in ("l", "st", "m", "nd", "rä")]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=80):
    return " ".join(random.Random(seed).choices(WORDS, k=words)) + "."


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    item = prose(7000, 30)
    texts = {i: prose(i) for i in range(200)} | {i: prose(i).upper() + "!!! ### $$$ " * 20 for i in range(200, 260)}
    texts |= {300: texts[3], 301: texts[4] + " more", 302: prose(302) + " " + item + " " + prose(303),
              303: prose(304) + " mail ann@example.com now", 304: None, 305: ""}
    docs = spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in texts.items()], DOCS)
    folder = str(tmp_path)
    spark.createDataFrame([(i, int(i < 200)) for i in range(260) if i % 2], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs.write.parquet(f"{folder}/documents.parquet")

    left, none = docs, docs.limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left, none = stage(spark, left, folder), stage(spark, none, folder)
        assert left.dtypes == docs.dtypes and none.dtypes == docs.dtypes and none.count() == 0, name
    kept = {r.doc_id: r for r in left.collect()}
    assert set(range(200)) <= set(kept) and not {300, 301, 302} & set(kept)
    assert len([i for i in kept if 200 <= i < 260]) <= 3
    assert kept[303].text.endswith(" mail <email> now") and kept[303].n_chars == len(kept[303].text)
    assert corpus_pipeline.STAGES[-1][1](spark, none, folder).count() == 0
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept)


def test_a_users_own_quality_score_stays(spark, tmp_path):
    docs = spark.createDataFrame([(i, prose(i), "mine") for i in range(40)], "doc_id long, text string, quality_score string")
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert kept.dtypes == docs.dtypes and {r.quality_score for r in kept.collect()} == {"mine"}
