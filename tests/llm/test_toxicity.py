"""Toxic passages: the scan against a plain definition, and held-out accuracy on texts made up for the test."""

import random

from branchlytics.llm import toxicity

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in ("a", "e", "ir", "on") for c in ("l", "st", "m", "nd", "rä")]
RUDE = ["zwurgish", "plonker", "zwurgle"]  # invented insults


def plain_runs(gains):
    """The best run first, then the same on both sides of it."""
    best = max(((sum(gains[i:j + 1]), i - j, -i) for i in range(len(gains)) for j in range(i, len(gains))), default=(0,))
    if best[0] <= 0:
        return []
    first, last = -best[2], -best[2] - best[1]
    after = [(i + last + 1, j + last + 1, s) for i, j, s in plain_runs(gains[last + 1:])]
    return plain_runs(gains[:first]) + [(first, last, best[0])] + after


def test_scan_finds_all_maximal_runs():
    chance = random.Random(3)
    for size in [0, 1, 2] + [12] * 200 + [30] * 30:
        # distinct powers of two leave no ties between runs, and no rounding
        gains = [chance.choice((-1, 1)) * (chance.randrange(1, 9) + 2.0 ** -(i + 5)) for i in range(size)]
        assert toxicity.maximal_runs(gains) == plain_runs(gains)


def rows(spark):
    chance = random.Random(1)
    texts, labels = {}, {}
    for i in range(600):
        words = chance.choices(WORDS, k=chance.choice((8, 60, 400)))
        labels[i] = int(i % 6 == 0)
        if labels[i]:
            for _ in range(3):
                words.insert(chance.randrange(len(words)), chance.choice(RUDE))
        texts[i] = " ".join(words)
    return texts, labels


def test_held_out_texts_and_passages(spark):
    texts, labels = rows(spark)
    texts |= {1000: None, 1001: "", 1002: "!!! 123", 1003: "bal " * 30_000, 1004: texts[6],
              1005: "İ “" + RUDE[0] + "” " + " ".join(WORDS[:10]), 1006: "中文字符没有空格" * 20}
    table = [(i, t, 1.5, "mine") for i, t in texts.items()] + [(6, texts[6], 2.5, "mine")]
    docs = spark.createDataFrame(table, "doc_id long, text string, score double, id string").repartition(3)  # names clash
    known = spark.createDataFrame([(i, x) for i, x in labels.items() if i % 4] + [(1, None), (2, 0)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(docs, known).collect()
    assert sorted(r.doc_id for r in found) == sorted(i for i, *_ in table)
    score = {r.doc_id: r.score for r in found}
    assert all(0 <= s <= 1 for s in score.values())
    held = [i for i in labels if i % 4 == 0]
    assert sum((score[i] >= 0.7) == labels[i] for i in held) >= 0.97 * len(held)
    assert score[1000] == score[1001] and score[1004] == score[6] and max(score[i] for i in (1000, 1002, 1003, 1006)) < 0.7
    spans = {r.doc_id: r.passages for r in found}
    for i in held:
        rude = [s for s in spans[i] if any(w in texts[i][s.start:s.end] for w in RUDE)]
        assert bool(rude) == bool(labels[i])
    assert any(texts[1005][s.start:s.end] == RUDE[0] for s in spans[1005])


def test_without_rows_or_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "bal"), (2, None)], "doc_id long, text string")
    for labels, share in (([], 0.5), ([(1, None)], 0.5), ([(1, 1)], 1.0), ([(1, 0)], 0.0)):
        known = spark.createDataFrame(labels, "doc_id long, toxic int")
        assert [(r.score, r.passages) for r in toxicity.score_toxicity(docs, known).collect()] == [(share, [])] * 2
    both = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert toxicity.score_toxicity(docs.limit(0), both).count() == 0
    assert toxicity.score_toxicity(docs, both).count() == 2
