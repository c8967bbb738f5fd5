"""Tell the language of texts by unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability.  A
word's probability is the sum over all ways to cut it into pieces, found by a
forward pass; a text's is the product over its words.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from branchlytics.llm.common import Fingerprints, slices, word_bounds

LONGEST_WORD = 24  # bytes; longer words are scored in stretches, so longer pieces are never used


class PieceModel:
    """Forward and backward passes over words; ``chance`` is pieces x languages, last row 0."""

    def __init__(self, pieces: list[bytes], chance: np.ndarray):
        self.prints, self.chance = Fingerprints(), chance
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        self.prints.load(data)
        marks = self.prints(ends - [len(p) for p in pieces], ends)
        self.order = np.argsort(marks)
        self.marks = marks[self.order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[marks >> np.uint64(44)] = True

    def find(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Piece number of each byte range; the last row of ``chance`` if it is no piece."""
        marks = self.prints(start, end)
        out = np.full(len(marks), len(self.order))
        maybe = np.flatnonzero(self.seen[marks >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.marks, marks[maybe]), len(self.marks) - 1)
        hit = self.marks[at] == marks[maybe]
        out[maybe[hit]] = self.order[at[hit]]
        return out

    def words(self, data: np.ndarray, rows: np.ndarray):
        """Distinct words (start, length; longest first), and for every word its row and number."""
        self.prints.load(data)
        start, end, row = word_bounds(data, rows)
        parts = -(-(end - start) // LONGEST_WORD)
        word = np.repeat(np.arange(len(start)), parts)
        start = start[word] + LONGEST_WORD * (np.arange(len(word)) - (np.cumsum(parts) - parts)[word])
        end, row = np.minimum(start + LONGEST_WORD, end[word]), row[word]
        _, first, number = np.unique(self.prints(start, end), return_index=True, return_inverse=True)
        start, length = start[first], (end - start)[first]
        order = np.argsort(-length, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        return start[order], length[order], row, rank[number]

    def forward(self, start: np.ndarray, length: np.ndarray, keep: bool = False):
        """Probability of each word in each language, and if asked the pieces and sums on the way."""
        sums = [np.ones((len(start), self.chance.shape[1]))]
        result, used = np.empty_like(sums[0]), []
        for i in range(1, (length[0] if len(length) else 0) + 1):
            live = int(np.searchsorted(-length, -i, "right"))
            total = np.zeros((live, self.chance.shape[1]))
            for size in range(1, i + 1):
                piece = self.find(start[:live] + i - size, start[:live] + i)
                hit = np.flatnonzero(piece < len(self.order))
                total[hit] += sums[i - size][hit] * self.chance[piece[hit]]
                if keep:
                    used.append((i, size, hit, piece[hit]))
            sums.append(total)
            ends = slice(int(np.searchsorted(-length, -i, "left")), live)
            result[ends] = total[ends]
        return (result, sums, used) if keep else result

    def expected(self, start: np.ndarray, length: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Expected uses of each piece, for words with a weight per language."""
        result, sums, used = self.forward(start, length, True)
        back = [np.zeros_like(s) for s in sums]
        for i in range(len(sums) - 1, 0, -1):
            ends = slice(int(np.searchsorted(-length, -i, "left")), len(sums[i]))
            back[i][ends] = weight[ends] / result[ends]
            for end, size, hit, piece in used:
                if end == i:
                    back[i - size][hit] += back[i][hit] * self.chance[piece]
        count = np.zeros_like(self.chance)
        for end, size, hit, piece in used:
            flow = sums[end - size][hit] * self.chance[piece] * back[end][hit]
            for k in range(flow.shape[1]):
                count[:, k] += np.bincount(piece, flow[:, k], len(count))
        return count


def vocabulary(path: str) -> list[bytes]:
    """Pieces of a public rank file in lower case without white space, up to ``LONGEST_WORD`` bytes."""
    with open(path, "rb") as f:
        pieces = {base64.b64decode(line.split()[0]).strip().lower() for line in f}
    return sorted({p for p in pieces if 0 < len(p) <= LONGEST_WORD} | {bytes([b]) for b in range(256)})


def fit(docs: DataFrame, pieces: list[bytes], languages: list[str], text_column: str = "text",
        lang_column: str = "lang", rounds: int = 3) -> np.ndarray:
    """Piece probabilities per language, by expectation maximisation over the words of ``docs``."""
    sample = docs.select(F.lower(text_column), lang_column).toArrow()
    chance = np.ones((len(pieces) + 1, len(languages)))
    chance *= np.array([300.0 ** -len(p) for p in pieces] + [0])[:, None]
    model = PieceModel(pieces, chance)
    number = {name: k for k, name in enumerate(languages)}
    lang = np.array([number[x] for x in sample[1].to_pylist()], np.int64)
    for _ in range(rounds):
        count = np.zeros_like(chance)
        for first, _, data, rows in slices(sample[0].combine_chunks()):
            start, length, row, word = model.words(data, rows)
            weight = np.bincount(word * len(languages) + lang[row + first], minlength=len(start) * len(languages))
            count += model.expected(start, length, weight.reshape(len(start), -1).astype(float))
        count[:-1] += 0.1
        model.chance = count / count.sum(axis=0)
        model.chance[-1] = 0
    return model.chance


def _predict(pieces: list[bytes], chance: np.ndarray, languages: list[str]):
    def run(batches):
        model = PieceModel(pieces, chance)
        for batch in batches:
            likely = np.zeros((batch.num_rows, len(languages)))
            for first, last, data, rows in slices(batch.column(1), 4 << 20):
                start, length, row, word = model.words(data, rows)
                score = np.log(np.maximum(model.forward(start, length), 1e-300))
                for k in range(len(languages)):
                    likely[first:last, k] = np.bincount(row, score[word, k], last - first)
            best = likely.argmax(axis=1)
            share = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(languages).take(pa.array(best)), pa.array(share)],
                names=[batch.schema.names[0], "has_letter", "lang_pred", "score"])

    return run


def identify_language(docs: DataFrame, learn: Column, rank_file: str | None = None, sample_rows: int = 1000,
                      id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Predict the language of every text: ``id_column``, ``lang_pred`` and ``score`` (0 to 1).

    Learns from about ``sample_rows`` texts of each language, taken by a hash of the
    id among the rows where ``learn`` holds and language and text are known.  Null
    texts and texts without a letter, and all texts if nothing can be learned, give
    ``und`` with score 0.  Equally likely languages give the first in name order.
    Other columns and the language column are never part of a prediction.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    known = docs.where(learn & F.col(lang_column).isNotNull() & F.col(text_column).isNotNull())
    size = {r[0]: r[1] for r in known.groupBy(lang_column).count().collect()}
    languages = sorted(size)
    text = F.coalesce(F.col(text_column), F.lit(""))
    letter = text.rlike(r"\p{L}")
    if not languages:
        return docs.select(id_column, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    share = F.lit(0)
    for name in languages:
        share = F.when(F.col(lang_column) == name, int(1e6 * sample_rows / size[name]) + 1).otherwise(share)
    pieces = vocabulary(rank_file)
    chance = fit(known.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < share), pieces, languages,
                 text_column, lang_column)
    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("id"), F.lower(text).alias("text"), letter.alias("has_letter")).mapInArrow(
        _predict(pieces, chance, languages), "id " + kind + ", has_letter boolean, lang_pred string, score double")
    return found.select(F.col("id").alias(id_column),
                        F.when(F.col("has_letter"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"))
