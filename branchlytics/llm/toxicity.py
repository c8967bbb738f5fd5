"""Find toxic passages and score documents by the most extraordinary of them.

Each word has a log-odds score, learned from labelled documents.  A word seen
rarely leans on the words that begin alike: the estimate for each beginning is the
Dirichlet prior of the next longer one.  One linear scan finds every maximal
scoring run of words.  How high such runs get by chance in a text of that length
follows an extreme-value law, so passages of short and long texts compare.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from branchlytics.llm.common import UNUSUAL, Fingerprints, mix, slices, word_bounds

BEGINNINGS = (3, 4, 5, 6, 8)  # bytes of a word that are counted, besides the whole word
BINS = 1 << 20  # hashed beginnings and words; bounds the model whatever the vocabulary
STRENGTH = 1.0  # documents that a prior counts for
COST = 2.0  # taken off each word's log-odds, so that ordinary text scores below 0
SPAN = "array<struct<start int, end int, score double>>"


class Model(NamedTuple):
    toxic: np.ndarray  # toxic documents by bin; the last bin is for no word at all
    total: np.ndarray
    share: float  # toxic documents of all
    rate: float = 1.0  # of the extreme-value law
    chance: float = 1.0
    slope: float = 1.0  # from the law's score to log-odds of the label
    level: float = 0.0


def plain_text(text: Column) -> Column:
    """Lower-case text with blanks for punctuation beyond ASCII, character by character as long as before."""
    text = F.coalesce(text, F.lit(""))
    lower = F.lower(F.when(text.contains("İ"), F.translate(text, "İ", "i")).otherwise(text))
    return F.when(lower.rlike(UNUSUAL), F.regexp_replace(lower, r"[^\p{L}\p{M}\p{N}\x00-\x7F]", " ")).otherwise(lower)


def words(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; characters of scripts written without spaces are words of their own."""
    start, end, row = word_bounds(data, rows)
    alone = (data >= 0xE3) & (data <= 0xE9)
    alone[:-1] |= (data[:-1] == 0xE0) & (data[1:] >= 0xB8) & (data[1:] <= 0xBB)
    if not alone.any():
        return start, end, row
    inside = np.repeat(np.arange(len(start)), end - start)
    place = np.arange(len(inside)) + np.repeat(start - np.concatenate([[0], np.cumsum(end - start)[:-1]]), end - start)
    lead = (data[place] & 0xC0) != 0x80
    place, inside = place[lead], inside[lead]
    opens = alone[place] | (place == start[inside])
    opens[1:] |= alone[place[:-1]]
    start, inside = place[opens], inside[opens]
    last = np.append(inside[1:] != inside[:-1], True)
    return start, np.where(last, end[inside], np.append(start[1:], 0)), row[inside]


def word_bins(prints: Fingerprints, data: np.ndarray, rows: np.ndarray):
    """The words of a slice, and for each the bins of its beginnings and of itself, shortest first."""
    prints.load(data)
    start, end, row = words(data, rows)
    bins = []
    for level, length in enumerate(BEGINNINGS):
        longer = end - start > length
        print_ = prints(start[longer], start[longer] + length) + np.uint64(level)
        found = np.full(len(start), BINS)
        found[longer] = mix(print_) & np.uint64(BINS - 1)
        bins.append(found)
    bins.append((mix(prints(start, end) + np.uint64(len(BEGINNINGS))) & np.uint64(BINS - 1)).astype(np.int64))
    return start, end, row, bins


def word_scores(model: Model, bins: list[np.ndarray], row: np.ndarray) -> np.ndarray:
    """Log-odds of each word against the share of toxic documents, less the cost of a word.

    A word that speaks for toxicity counts half when its text uses it again, then a
    third and so on: a text that repeats one word doesn't say more each time.
    """
    share = np.full(len(bins[0]), model.share)
    for found in bins:
        share = (model.toxic[found] + STRENGTH * share) / (model.total[found] + STRENGTH)
    share = np.clip(share, 1e-9, 1 - 1e-9)
    score = np.log(share / (1 - share)) - np.log(model.share / (1 - model.share)) - COST
    high = np.flatnonzero(score > 0)
    if len(high):
        same = row[high] * (BINS + 1) + bins[-1][high]
        order = np.argsort(same, kind="stable")
        opens = np.flatnonzero(np.append(True, same[order][1:] != same[order][:-1]))
        use = np.arange(len(high)) - np.repeat(opens, np.diff(np.append(opens, len(high))))
        score[high[order]] /= use + 1
    return score


def maximal_runs(gains: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring runs as first and last position and score, in linear time.

    No run can be extended or cut to score higher, and no two overlap.
    """
    total, runs = 0.0, []  # each run: sum before it, sum with it, first, last, nearest earlier run with a smaller sum before it
    for i, gain in enumerate(gains):
        before, total = total, total + gain
        if gain <= 0:
            continue
        first, earlier = i, len(runs) - 1
        while True:
            while earlier >= 0 and runs[earlier][0] >= before:
                earlier = runs[earlier][4]
            if earlier < 0 or runs[earlier][1] >= total:
                break
            before, _, first, _, link = runs[earlier]
            del runs[earlier:]
            earlier = link
        runs.append((before, total, first, i, earlier))
    return [(first, last, after - before) for before, after, first, last, _ in runs]


def passages(model: Model, prints: Fingerprints, data: np.ndarray, rows: np.ndarray):
    """Per text its number of words and its runs: start and end byte and score."""
    start, end, row, bins = word_bins(prints, data, rows)
    size = np.bincount(row, minlength=len(rows) - 1)
    found: list[list[tuple[int, int, float]]] = [[] for _ in size]
    if len(row):
        score = word_scores(model, bins, row)
        # neighbours of one sign are one step of the scan
        turns = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | ((score[1:] > 0) != (score[:-1] > 0))))
        sums, ends, of = np.add.reduceat(score, turns), np.append(turns[1:], len(row)) - 1, row[turns]
        for text in np.unique(of[sums > 0]):
            low, high = np.searchsorted(of, [text, text + 1])
            found[text] = [(int(start[turns[low + a]]), int(end[ends[low + b]]), s)
                           for a, b, s in maximal_runs(sums[low:high].tolist())]
    return size, found


def evidence(model: Model, size: int, scores: list[float]) -> float:
    """How far the runs of a text exceed chance, in nats: the best one, and all others that exceed it too."""
    base = np.log(model.chance * max(size, 1))
    over = sorted((model.rate * s - base for s in scores), reverse=True) or [-base]
    return float(over[0] + sum(x for x in over[1:] if x > 0))


def _count(batches):
    prints, totals = Fingerprints(), np.zeros((2, BINS + 1), np.int64)
    for batch in batches:
        labels = batch.column(1).to_numpy(zero_copy_only=False)
        for first, last, data, rows in slices(batch.column(0)):
            _, _, row, bins = word_bins(prints, data, rows)
            label = labels[first:last]
            for found in bins:
                once = np.unique(row * (BINS + 1) + found)
                for kind in (0, 1):
                    totals[kind] += np.bincount((once % (BINS + 1))[label[once // (BINS + 1)] == kind], minlength=BINS + 1)
    used = np.flatnonzero(totals[:, :BINS].sum(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(totals[k][used]) for k in (0, 1))], names=["bin", "clean", "toxic"])


def _measure(model: Model):
    """Per text: words, label, the scores of its runs, and the sums that give the law's rate."""
    def run(batches):
        prints = Fingerprints()
        for batch in batches:
            size, runs, tilt = [], [], []
            for _, _, data, rows in slices(batch.column(0)):
                _, _, row, bins = word_bins(prints, data, rows)
                steps = np.clip(np.round(word_scores(model, bins, row) * 4), -40, 40).astype(int) + 40
                tilt += np.bincount(row * 81 + steps, minlength=81 * (len(rows) - 1)).reshape(-1, 81).tolist()
                n, found = passages(model, prints, data, rows)
                size += n.tolist()
                runs += [[s for *_, s in spans] for spans in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(size, pa.int64()), batch.column(1), pa.array(runs, pa.list_(pa.float64())), pa.array(tilt, pa.list_(pa.int64()))],
                names=["size", "label", "runs", "steps"])

    return run


def _rate(steps: np.ndarray) -> float:
    """The positive root of E[exp(rate * score)] = 1 over ordinary words."""
    share = (steps + 1e-9) / (steps + 1e-9).sum()
    value = (np.arange(81) - 40) / 4
    low, high = 0.01, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if share @ np.exp(middle * value) < 1 else (low, middle)
    return low


def _fit(x: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and level of a logistic curve, by Newton steps on a slightly damped likelihood."""
    middle, spread = x.mean(), x.std() + 1e-9
    rows, weights = np.column_stack([(x - middle) / spread, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (p - label) + 1e-2 * weights
        weights -= np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2), slope)
    return float(weights[0] / spread), float(weights[1] - weights[0] * middle / spread)


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic") -> Model | None:
    """Learn word scores and their chance law; None unless both labels occur.

    About ``sample_rows`` toxic and as many clean documents are used, taken by a hash of
    the id.  Words are counted in four fifths of them; the rest fits the law and the
    final curve.
    """
    marked = (labels.where(F.col(label_column).isNotNull()).groupBy(id_column)
              .agg((F.max(label_column) > 0).cast("int").alias("label")))
    total, toxic = marked.agg(F.count("*"), F.sum("label")).first()
    if not toxic or toxic == total:
        return None
    limit = F.when(F.col("label") == 1, sample_rows / toxic).otherwise(sample_rows / (total - toxic))
    drawn = marked.where(F.pmod(F.xxhash64(id_column, F.lit("draw")), F.lit(1_000_000)) < limit * 1_000_000)
    # the sample is bounded, so its ids go to the texts and no text is moved
    rows = docs.select(id_column, text_column).join(F.broadcast(drawn), id_column).withColumn(
        "part", F.pmod(F.xxhash64(id_column, F.lit("part")), F.lit(5)))
    texts = lambda part: part.select(plain_text(F.col(text_column)).alias("text"), "label")
    counts = (texts(rows.where("part > 0")).mapInArrow(_count, "bin long, clean long, toxic long")
              .groupBy("bin").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow())  # at most BINS rows
    kinds = np.zeros((2, BINS + 1))
    for kind, name in enumerate(("clean", "toxic")):
        kinds[kind][counts["bin"].to_numpy()] = counts[name].to_numpy()
    odds = min(toxic, sample_rows) / min(total - toxic, sample_rows)
    model = Model(kinds[1].astype(np.float32), kinds.sum(axis=0).astype(np.float32), odds / (1 + odds))
    tried = (texts(rows.where("part = 0")).mapInArrow(_measure(model), "size long, label int, runs array<double>, steps array<long>").toArrow())
    label = tried["label"].to_numpy()
    if not len(label) or label.min() == label.max():
        return model
    sizes, runs = tried["size"].to_numpy(), tried["runs"].to_pylist()
    rate = _rate(np.array(tried["steps"].to_pylist())[label == 0].sum(axis=0))
    best = np.array([max(r, default=0.0) for r in runs])
    clean = label == 0
    model = model._replace(rate=rate, chance=float(clean.sum() / (np.maximum(sizes, 1) * np.exp(-rate * best))[clean].sum()))
    slope, level = _fit(np.array([evidence(model, n, r) for n, r in zip(sizes, runs)]), label)
    # the curve was fitted to the sample's odds; texts come with those of all labels
    return model._replace(slope=slope, level=level + float(np.log(toxic / (total - toxic) / odds)))


def _score(model: Model):
    def run(batches):
        prints = Fingerprints()
        for batch in batches:
            score, spans = [], []
            for _, _, data, rows in slices(batch.column(0)):
                size, found = passages(model, prints, data, rows)
                letters = np.append(0, np.cumsum((data & 0xC0) != 0x80))
                base = np.log(model.chance * np.maximum(size, 1))
                for text, runs in enumerate(found):
                    score.append(evidence(model, size[text], [s for *_, s in runs]) * model.slope + model.level)
                    spans.append([(int(letters[a] - letters[rows[text]]), int(letters[b] - letters[rows[text]]), s)
                                  for a, b, s in runs if model.rate * s > base[text]])
            values = 1 / (1 + np.exp(-np.clip(np.array(score, float), -30, 30)))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(values), pa.array(spans, kind)], names=["id", "score", "passages"])

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic") -> DataFrame:
    """Per row of ``docs`` its id, ``score`` from 0 (clean) to 1 (toxic) and ``passages``.

    A passage gives its first character, the one after its last, and its summed
    log-odds; those that a text of that length may well hold by chance are left out.
    ``labels`` marks toxic documents with 1; an id labelled twice is toxic if any label
    says so, and null labels don't count.  Equal texts get equal scores and repeated
    rows stay; null counts as empty, which is scored like any text.  Unless both labels
    occur, every score is the share of toxic ones (0.5 without labels) and there are no
    passages.  Other columns are ignored.
    """
    model = learn_toxicity(docs, labels, sample_rows, id_column, text_column, label_column)
    if model is None:
        share = labels.agg(F.avg((F.col(label_column) > 0).cast("double"))).first()[0]
        return docs.select(id_column, F.lit(0.5 if share is None else share).alias("score"), F.array().cast(SPAN).alias("passages"))
    scored = docs.select(plain_text(F.col(text_column)).alias("text"), F.col(id_column).alias("id")).mapInArrow(
        _score(model), f"id {docs.schema[id_column].dataType.simpleString()}, score double, passages {SPAN}")
    return scored.withColumnRenamed("id", id_column)
