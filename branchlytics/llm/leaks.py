"""Find test items of benchmarks that occur in training documents.

The items form a BM25 inverted index.  Every passage of every document is a
query to it.  An item is retrieved if the passage reaches a set share of the
score that the item gives itself, and counts as leaked if the passage also holds
most of the word sequences of both its question and its answer.  Items of a few
words are looked up as they are: a document must hold all their words in a row.

Most passages are ruled out together: rare terms give a partial score per item,
and all common terms together can only add their known maxima.  What remains is
searched one by one with block-max WAND.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from branchlytics.llm.common import Fingerprints, mix, saved, slices, word_bounds, word_text

ITEMS_PER_INDEX = 20_000  # larger benchmarks are searched in parts, so an index always fits a task; the result is the same
LEAST_WORDS = 8  # shorter items must occur word for word
GRAM = 3
BLOCK = 64


def _runs(words: np.ndarray, length: int) -> np.ndarray:
    """Fingerprint of every run of ``length`` words."""
    value = words[:max(0, len(words) - length + 1)]
    for j in range(1, length):
        value = mix(value * np.uint64(31) + words[j:j + len(value)])
    return value


def _words(prints: Fingerprints, text: str) -> np.ndarray:
    data = np.frombuffer((text or "").lower().encode(), np.uint8)
    prints.load(data)
    start, end, _ = word_bounds(data, np.array([0, len(data)]))
    return prints(start, end)


class ItemIndex:
    """BM25 impacts of the items' terms, each as a share of the item's own score.

    ``total`` and ``mean`` are the number of items of at least ``LEAST_WORDS`` words and
    their mean length, ``documents`` tells how many of them have a term.  All three cover
    the whole benchmark, of which ``items`` may be a part.  ``short`` has the items of
    fewer words, by number of words and fingerprint of them all.
    """

    def __init__(self, items: list[tuple], total: int, mean: float, documents: dict[int, int], k1: float = 1.2, b: float = 0.75):
        prints = Fingerprints()
        self.ids, texts = [], []
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.short: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        for item, question, answer in items:
            q, a = _words(prints, question), _words(prints, answer)
            whole = np.concatenate([q, a])
            if 0 < len(whole) < LEAST_WORDS:
                self.short[len(whole)][int(_runs(whole, len(whole))[0])].append(item)
            elif len(whole):
                self.ids.append(item)
                texts.append(whole)
                # the joint belongs to the answer; a part too short for a sequence is covered by its neighbour
                self.parts.append((_runs(q, GRAM), _runs(np.concatenate([q[-(GRAM - 1):], a]), GRAM)))
        self.short = {length: dict(found) for length, found in self.short.items()}
        self.longest = max(map(len, texts), default=1)
        counts = [Counter(t.tolist()) for t in texts]
        postings = defaultdict(list)
        for i, c in enumerate(counts):
            norm = k1 * (1 - b + b * len(texts[i]) / mean)
            impact = {t: math.log(1 + (total - documents[t] + 0.5) / (documents[t] + 0.5)) * n * (k1 + 1) / (n + norm)
                      for t, n in c.items()}
            own = sum(impact.values())
            for t, x in impact.items():
                postings[t].append((i, x / own))
        self.terms = np.array(sorted(postings), np.uint64)
        lists = [postings[t] for t in self.terms.tolist()]
        self.items = [[i for i, _ in p] for p in lists]
        self.impacts = [[x for _, x in p] for p in lists]
        self.block_most = [[max(x[j:j + BLOCK]) for j in range(0, len(x), BLOCK)] for x in self.impacts]
        self.most = np.array([max(x) for x in self.impacts])
        self.first = np.cumsum([0, *map(len, lists)])
        self.flat_items = np.array([i for p in self.items for i in p], np.int64)
        self.flat_impacts = np.array([x for p in self.impacts for x in p])

    def retrieve(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """Items that the distinct ``terms`` score at least ``threshold``, by block-max WAND."""
        cursors = [[self.items[t][0], 0, t] for t in terms]
        found = []
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for n, (item, _, t) in enumerate(cursors):
                bound += self.most[t]
                if bound >= threshold:
                    pivot = item
                    break
            if pivot is None:
                break
            while n + 1 < len(cursors) and cursors[n + 1][0] == pivot:
                n += 1
            to = pivot
            if cursors[0][0] == pivot:
                here = cursors[:n + 1]
                if sum(self.block_most[t][at // BLOCK] for _, at, t in here) >= threshold:
                    score = sum(self.impacts[t][at] for _, at, t in here)
                    if score >= threshold:
                        found.append((pivot, score))
                    to = pivot + 1
                else:  # nothing in these blocks can do it: go on behind the first of them to end
                    to = min([self.items[t][min((at // BLOCK + 1) * BLOCK, len(self.items[t])) - 1] + 1 for _, at, t in here]
                             + [c[0] for c in cursors[n + 1:n + 2]])
            for c in cursors[:n + 1]:
                c[1] = bisect_left(self.items[c[2]], to, c[1])
                c[0] = self.items[c[2]][c[1]] if c[1] < len(self.items[c[2]]) else math.inf
            cursors = [c for c in cursors if c[0] < math.inf]
        return found


def possible(index: ItemIndex, passage: np.ndarray, term: np.ndarray, count: int, threshold: float) -> np.ndarray:
    """Passages in which some item may reach the threshold; (passage, term) are distinct pairs."""
    order = np.lexsort((index.most[term], passage))
    passage, term = passage[order], term[order]
    total = np.cumsum(index.most[term])
    starts = np.searchsorted(passage, np.arange(count))
    rest = total - np.concatenate([[0], total])[starts][passage]
    common = rest <= threshold / 2  # the least weighty terms of each passage
    spare = np.bincount(passage[common], index.most[term[common]], count)
    passage, term = passage[~common], term[~common]
    size = index.first[term + 1] - index.first[term]
    at = np.repeat(index.first[term] - np.cumsum(size) + size, size) + np.arange(size.sum())
    key, number = np.unique(np.repeat(passage, size) * len(index.ids) + index.flat_items[at], return_inverse=True)
    score = np.bincount(number, index.flat_impacts[at], len(key))
    return np.unique(key[score + spare[key // max(1, len(index.ids))] >= threshold - 1e-9] // max(1, len(index.ids)))


def _searcher(index: ItemIndex, threshold: float, overlap: float):
    """Function that lists (row, item, score, question overlap, answer overlap) for a column of texts."""
    prints = Fingerprints()
    seen = np.zeros(1 << 18, bool)
    seen[index.terms >> np.uint64(46)] = True
    stride = index.longest
    short = {length: np.array(sorted(found), np.uint64) for length, found in index.short.items()}

    def find(texts: pa.Array) -> list[tuple]:
        out = []
        for first, last, data, rows in slices(texts):
            prints.load(data)
            start, end, row = word_bounds(data, rows)
            word = prints(start, end)
            for length, wanted in short.items():
                runs = _runs(word, length)
                at = np.flatnonzero(wanted[np.minimum(np.searchsorted(wanted, runs), len(wanted) - 1)] == runs)
                at = at[row[at] == row[at + length - 1]]
                for r, run in set(zip(row[at].tolist(), runs[at].tolist())):
                    out += [(r + first, item, 1.0, 1.0, 1.0) for item in index.short[length][run]]
            if not index.ids:
                continue
            begin = np.searchsorted(row, np.arange(last - first + 1))
            # passages of two strides, one stride apart: each item lies whole in one of them
            many = np.maximum(-(-np.diff(begin) // stride) - 1, 1)
            offset = np.concatenate([[0], np.cumsum(many)])
            known = np.flatnonzero(seen[word >> np.uint64(46)])
            at = np.minimum(np.searchsorted(index.terms, word[known]), len(index.terms) - 1)
            hit = index.terms[at] == word[known]
            known, term = known[hit], at[hit]
            step = (known - begin[row[known]]) // stride
            own, before = step < many[row[known]], step > 0
            passage = np.concatenate([(offset[row[known]] + step)[own], (offset[row[known]] + step - 1)[before]])
            pair = np.unique(passage * len(index.terms) + np.concatenate([term[own], term[before]]))
            passage, term = pair // len(index.terms), pair % len(index.terms)
            for p in possible(index, passage, term, int(offset[-1]), threshold).tolist():
                terms = term[np.searchsorted(passage, p):np.searchsorted(passage, p + 1)].tolist()
                retrieved = index.retrieve(terms, threshold)
                if retrieved:
                    r = int(np.searchsorted(offset, p, "right")) - 1
                    a = begin[r] + (p - offset[r]) * stride
                    grams = _runs(word[a:min(a + 2 * stride, begin[r + 1])], GRAM)
                for item, score in retrieved:
                    question, answer = (float(np.isin(g, grams).mean()) if len(g) else 1.0 for g in index.parts[item])
                    if min(question, answer) >= overlap:
                        out.append((r + first, index.ids[item], score, question, answer))
        return out

    return find


def _pairs(index: ItemIndex, threshold: float, overlap: float, item_type: pa.DataType):
    def run(batches):
        find = _searcher(index, threshold, overlap)
        for batch in batches:
            if out := find(batch.column(1)):
                row, item, *rest = zip(*out)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(item, item_type), *map(pa.array, rest)],
                                                 names=["id", "item", "score", "question_overlap", "answer_overlap"])

    return run


def _clean(index: ItemIndex, threshold: float, overlap: float):
    def run(batches):
        find = _searcher(index, threshold, overlap)
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            keep[[hit[0] for hit in find(batch.column(0))]] = False
            yield pa.RecordBatch.from_arrays(batch.columns[1:], schema=pa.schema([*batch.schema][1:])).filter(pa.array(keep))

    return run


def _terms(batches):
    """Number of words and distinct terms of each item that is long enough for the index."""
    prints = Fingerprints()
    for batch in batches:
        part, words, terms = [], [], []
        for number, question, answer in zip(*(batch.column(c).to_pylist() for c in ("part", "question", "answer"))):
            whole = np.concatenate([_words(prints, question), _words(prints, answer)])
            if len(whole) >= LEAST_WORDS:
                part.append(number)
                words.append(len(whole))
                terms.append(np.unique(whole).view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(words, pa.int64()), pa.array(terms, pa.list_(pa.int64()))],
                                         names=["part", "words", "terms"])


def item_indexes(items: DataFrame, item_column: str) -> Iterator[ItemIndex]:
    """Indexes that together hold all items, one at a time, weighted by the terms of the whole benchmark."""
    parts = max(1, math.ceil(items.count() / ITEMS_PER_INDEX))
    chosen = F.pmod(F.xxhash64(item_column, "question"), F.lit(parts)).cast("int")
    stored = saved(items.select(F.col(item_column).alias("item"), word_text(F.col("question")).alias("question"),
                                word_text(F.col("answer")).alias("answer"), chosen.alias("part")), "test-items")
    terms = saved(stored.drop("item").mapInArrow(_terms, "part int, words long, terms array<long>"), "test-terms")
    total, mean = terms.agg(F.count("*"), F.avg("words")).first()
    having = terms.select("part", F.explode("terms").alias("term"))
    counts = having.groupBy("term").agg(F.count("*").alias("n"), F.collect_set("part").alias("parts"))
    counts = saved(counts, "term-counts") if parts > 1 else counts
    for part in range(parts):
        found = counts.where(F.array_contains("parts", part)).select("term", "n").toArrow()
        documents = dict(zip(found["term"].to_numpy().view(np.uint64).tolist(), found["n"].to_pylist()))
        index = ItemIndex([tuple(r) for r in stored.where(F.col("part") == part).drop("part").collect()], total, mean or 1.0, documents)
        if index.ids or index.short:
            yield index


def find_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.6,
               id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """Pairs of a document and a test item that it contains.

    ``items`` has ``item_column``, ``question`` and ``answer`` (null: empty).  Returns
    ``id_column``, ``item_column`` and the best ``score``, ``question_overlap`` and
    ``answer_overlap`` of any passage.  Case and punctuation don't count.  Items of
    fewer than ``LEAST_WORDS`` words are found where all their words stand in a row;
    in scripts without spaces each character is a word.  Null texts hold nothing; items repeated under several ids are each
    reported; an empty table on either side gives an empty result.
    """
    kind = {c: d.schema[c].dataType.simpleString() for d, c in ((docs, id_column), (items, item_column))}
    schema = f"id {kind[id_column]}, item {kind[item_column]}, score double, question_overlap double, answer_overlap double"
    texts = docs.select(F.col(id_column).alias("id"), word_text(F.col(text_column)).alias("text"))
    item_type = to_arrow_type(items.schema[item_column].dataType)
    found = docs.sparkSession.createDataFrame([], schema)
    for index in item_indexes(items, item_column):  # each part's hits are stored, so one index is held at a time
        found = found.unionByName(saved(texts.mapInArrow(_pairs(index, threshold, overlap, item_type), schema), "leaks"))
    return (found.groupBy(F.col("id").alias(id_column), F.col("item").alias(item_column))
            .agg(*(F.max(c).alias(c) for c in ("score", "question_overlap", "answer_overlap"))))


def drop_leaked(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.6,
                text_column: str = "text", item_column: str = "item_id") -> DataFrame:
    """The rows of ``docs`` that contain no test item, with all their columns; rules as in ``find_leaks``."""
    for index in item_indexes(items, item_column):
        text = word_text(F.col(text_column)).alias("__text")
        docs = docs.select(text, "*").mapInArrow(_clean(index, threshold, overlap), docs.schema)
    return docs


def split_items(items: DataFrame, text_column: str = "text") -> DataFrame:
    """``items`` with ``question`` and ``answer``, for benchmarks that keep both in one text: half its words each."""
    words = F.split(F.trim(F.coalesce(F.col(text_column), F.lit(""))), r"\s+")
    half = F.ceil(F.size(words) / 2).cast("int")
    return items.withColumns({"question": F.concat_ws(" ", F.slice(words, F.lit(1), half)),
                              "answer": F.concat_ws(" ", F.slice(words, half + 1, F.size(words)))})
