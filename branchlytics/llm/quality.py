"""Score text quality by positive-unlabelled learning.

Only texts known to be good and unlabelled texts are learned from.  With the
share of good texts among all (the class prior), the risk on the bad ones is the
risk on the unlabelled less that on the good; where this estimate turns
negative, training steps back instead of fitting it further.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from branchlytics.llm.common import Fingerprints, slices, word_bounds

MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def text_features(prints: Fingerprints, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Shape of each text: shares of character kinds, word lengths and repetition."""
    kinds = np.full(256, 5, np.int64)  # 5: control and other
    for kind, chars in enumerate((range(97, 123), range(65, 91), range(48, 58), (32,), (10,))):
        kinds[[*chars]] = kind
    kinds[128:] = 6
    kinds[[*MARKS]] = 7 + np.arange(len(MARKS))
    n, count = 7 + len(MARKS), len(rows) - 1
    of = np.repeat(np.arange(count), np.diff(rows))
    size = np.maximum(np.diff(rows), 1)
    shares = np.bincount(of * n + kinds[data], minlength=count * n).reshape(count, n) / size[:, None]
    prints.load(data)
    start, end, row = word_bounds(data, rows)
    word = prints(start, end)
    words = np.maximum(np.bincount(row, minlength=count), 1)
    again = np.zeros(len(row))
    again[1:] = (word[1:] == word[:-1]) & (row[1:] == row[:-1])
    order = np.lexsort((word, row))
    new = np.ones(len(row))
    new[1:] = (word[order][1:] != word[order][:-1]) | (row[order][1:] != row[order][:-1])
    upper = np.zeros(len(row)) if not len(row) else (kinds[data[end - 1]] == 1) & (end - start > 1)
    per_word = [np.bincount(row, x, count) / words for x in (again, upper, (end - start) / 10)]
    distinct = np.bincount(row[order], new, count) / np.sqrt(words)
    return np.column_stack([np.sqrt(shares), *per_word, distinct / 10, np.log1p(size) / 10, np.log1p(words) / 10])


def fit_positive_unlabelled(good: np.ndarray, mixed: np.ndarray, prior: float, hidden: int = 16,
                            steps: int = 600, rate: float = 0.02) -> tuple[np.ndarray, ...]:
    """Weights of a small network that minimises the non-negative unbiased risk with logistic loss."""
    middle = mixed.mean(axis=0)
    spread = mixed.std(axis=0) + 1e-3
    good, mixed = (np.clip((x - middle) / spread, -8, 8) for x in (good, mixed))
    chance = np.random.default_rng(7)
    weights = [chance.normal(0, 0.2, (good.shape[1], hidden)), np.zeros(hidden), chance.normal(0, 0.2, hidden), np.zeros(1)]
    first, second = [0 * w for w in weights], [0 * w for w in weights]
    both, n = np.vstack([good, mixed]), len(good)
    for step in range(1, steps + 1):
        inner = np.tanh(both @ weights[0] + weights[1])
        out = inner @ weights[2] + weights[3]
        chance_good = 1 / (1 + np.exp(-out))
        bad_loss = np.logaddexp(0, out)
        bad_risk = bad_loss[n:].mean() - prior * bad_loss[:n].mean()
        slope = np.concatenate([-prior * chance_good[:n] / n, chance_good[n:] / len(mixed)])
        if bad_risk < 0:
            slope = -slope
        else:
            slope[:n] += prior * (chance_good[:n] - 1) / n
        back = np.outer(slope, weights[2]) * (1 - inner ** 2)
        slopes = [both.T @ back + 1e-4 * weights[0], back.sum(axis=0), inner.T @ slope + 1e-4 * weights[2], slope.sum(keepdims=True)]
        for i, g in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            weights[i] = weights[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return middle, spread, *weights


def predict(model: tuple[np.ndarray, ...], features: np.ndarray) -> np.ndarray:
    middle, spread, a, b, c, d = model
    return 1 / (1 + np.exp(-(np.tanh(np.clip((features - middle) / spread, -8, 8) @ a + b) @ c + d)))


def _features(batches):
    prints = Fingerprints()
    for batch in batches:
        parts = [text_features(prints, data, rows) for _, _, data, rows in slices(batch.column(0))]
        if parts:
            values = np.vstack(parts)
            yield pa.RecordBatch.from_arrays([
                pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), pa.array(values.ravel())),
                batch.column(1)], names=["features", "good"])


def _score(model, score_column: str):
    def run(batches):
        prints = Fingerprints()
        for batch in batches:
            scores = [predict(model, text_features(prints, data, rows)) for _, _, data, rows in slices(batch.column(0))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.concatenate(scores or [np.zeros(0)]))],
                                             names=[*batch.schema.names[1:], score_column])

    return run


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "quality") -> tuple[np.ndarray, ...] | None:
    """Fit the classifier; None if no text is labelled good.

    The class prior is the share of good texts among the labelled ones.  About
    ``sample_rows`` good and as many unlabelled texts are used, taken by a hash of the id.
    """
    marked = labels.where(F.col(label_column).isNotNull()).groupBy(id_column).agg(F.max(label_column).alias("label"))
    total, good = marked.agg(F.count("*"), F.sum((F.col("label") == 1).cast("long"))).first()
    if not good:
        return None
    narrow = docs.select(id_column, F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    draw = F.pmod(F.xxhash64(id_column, F.lit("draw")), F.lit(1_000_000))
    trusted = narrow.join(marked.where((F.col("label") == 1) & (draw < int(1e6 * sample_rows / good) + 1)), id_column, "left_semi")
    unlabelled = narrow.where(draw >= 1_000_000 - int(1e6 * sample_rows / max(1, docs.count())) - 1)
    rows = (trusted.select("text", F.lit(True).alias("good")).unionByName(unlabelled.select("text", F.lit(False).alias("good")))
            .mapInArrow(_features, "features array<double>, good boolean").toArrow())
    features, positive = np.array(rows["features"].to_pylist()), rows["good"].to_numpy()
    if positive.all() or not positive.any():
        return None
    return fit_positive_unlabelled(features[positive], features[~positive], good / total)


def score_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "quality", score_column: str = "quality_score") -> DataFrame:
    """All rows and columns of ``docs`` with ``score_column``, from 0 (bad) to 1 (good); it replaces one of that name.

    ``labels`` marks good texts with 1; ids labelled twice count as good if any label
    is.  Only the text decides a score; null counts as empty and is scored too.
    Without any good label every score is 0.5.
    """
    model = learn_quality(docs, labels, sample_rows, id_column, text_column, label_column)
    if model is None:
        return docs.withColumn(score_column, F.lit(0.5))
    schema = docs.drop(score_column).schema.add(score_column, "double")
    return docs.drop(score_column).select(F.coalesce(F.col(text_column), F.lit("")).alias("__text"), "*").mapInArrow(_score(model, score_column), schema)
