"""Group near-duplicate documents with DartMinHash signatures.

Darts fall on a document's word shingles at random times, the more the heavier
the shingle, and each hits one coordinate of the signature.  A coordinate keeps
its earliest dart.  The same shingle gets the same darts everywhere, so two
documents agree on a coordinate with the probability of their weighted Jaccard
similarity.  Documents that agree on a band of coordinates are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from branchlytics.llm.common import Fingerprints, free_name, mix, saved, slices, text_key, word_bounds, word_text

BANDS, ROWS = 24, 4  # finds a pair of similarity 0.8 with probability 1 - 3e-6
COUNTERS = 1 << 20


def shingles(prints: Fingerprints, data: np.ndarray, rows: np.ndarray, words: int) -> tuple[np.ndarray, ...]:
    """Row, hash and count of every distinct shingle; a text with fewer words is one shingle."""
    prints.load(data)
    start, end, row = word_bounds(data, rows)
    word = prints(start, end)
    last = np.searchsorted(row, row, "right")  # end of the row's words
    at = np.arange(len(row))
    at = at[(at + words <= last) | (at == np.searchsorted(row, row, "left"))]
    value = word[at]
    for j in range(1, words):
        more = at + j < last[at]
        value[more] = mix(value[more] * np.uint64(31) + word[at[more] + j])
    row = row[at]
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    new = np.flatnonzero(new)
    return row[new], value[new], np.diff(np.append(new, len(row)))


def dart_signatures(row: np.ndarray, element: np.ndarray, weight: np.ndarray, rows: int, k: int) -> np.ndarray:
    """Signatures (``rows`` x ``k``) of weighted sets given as (row, element, weight); 0 where a set is empty."""
    total = np.bincount(row, weight, rows)
    out = np.zeros((rows, k), np.uint64)
    # unit squares of each element's region; a fraction of the last one may be cut off
    squares = np.ceil(weight).astype(np.int64)
    index = np.repeat(np.arange(len(row)), squares)
    level = np.arange(len(index)) - np.repeat(np.cumsum(squares) - squares, squares)
    row, seed = row[index], mix(element[index] + mix(level + 1))
    inside = np.minimum(weight[index] - level, 1.0)
    open_, until = total > 0, k * (np.log(k) + 3.0)
    unit = lambda x: ((x >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)
    while open_.any():
        limit = np.where(open_, until / np.maximum(total, 1e-300), 0)
        live = np.flatnonzero(open_[row])
        time, spot, dart, throw = np.zeros(len(live)), [], [], 0
        times = []
        while len(live):
            throw += 1
            value = mix(seed[live] + np.uint64(throw * 0xD1342543DE82EF95 % (1 << 64)))
            time = time - np.log(unit(value))
            early = time < limit[row[live]]
            live, time, value = live[early], time[early], value[early]
            hit = unit(mix(value + np.uint64(1))) < inside[live]
            other = mix(value + np.uint64(2))
            spot.append((row[live] * k + (other % np.uint64(k)).astype(np.int64))[hit])
            dart.append(other[hit] | np.uint64(1))
            times.append(time[hit])
        spot, dart = np.concatenate(spot), np.concatenate(dart)
        late_first = np.argsort(-np.concatenate(times), kind="stable")
        out.ravel()[spot[late_first]] = dart[late_first]  # of several darts the earliest is written last
        open_ &= (out == 0).any(axis=1)
        until *= 2
    return out


def _bands(words: int, bands: int, per_band: int, weighted: bool):
    def run(batches):
        prints = Fingerprints()
        for batch in batches:
            for first, last, data, rows in slices(batch.column(1)):
                row, value, count = shingles(prints, data, rows, words)
                have = np.unique(row)
                weight = count.astype(np.float64) if weighted else np.ones(len(row))
                signature = dart_signatures(np.searchsorted(have, row), value, weight, len(have), bands * per_band)
                signature = signature.reshape(len(have), bands, per_band)
                band = np.broadcast_to(mix(np.arange(bands)), (len(have), bands))
                for j in range(per_band):
                    band = mix(band * np.uint64(31) + signature[:, :, j])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.repeat(have + first, bands))),
                     pa.array(band.ravel().view(np.int64))], names=["key", "band"])

    return run


def _sets(words: int, weighted: bool):
    def run(batches):
        prints = Fingerprints()
        for batch in batches:
            for first, last, data, rows in slices(batch.column(1)):
                row, value, count = shingles(prints, data, rows, words)
                if weighted:  # each further occurrence is an element of its own
                    index = np.repeat(np.arange(len(row)), count)
                    nth = np.arange(len(index)) - np.repeat(np.cumsum(count) - count, count)
                    row, value = row[index], mix(value[index] + nth.astype(np.uint64))
                offsets = np.searchsorted(row, np.arange(last - first + 1)).astype(np.int32)
                short = (value >> np.uint64(32)).astype(np.uint32).view(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.ListArray.from_arrays(offsets, short)],
                    names=["key", "elements"])

    return run


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Label the ends of ``links`` with the least key that they reach: ``key``, ``label``."""
    both = links.select(F.col(a).alias("key"), F.col(b).alias("other"))
    both = saved(both.unionByName(both.select(F.col("other").alias("key"), F.col("key").alias("other"))), "links")
    labels = saved(both.groupBy("key").agg(F.min("other").alias("label"))
                   .select("key", F.least("key", "label").alias("label")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("key", "other"), "other")
                .groupBy("key").agg(F.min("label").alias("near")))
        stepped = labels.join(near, "key").select("key", "label", F.least("label", "near").alias("next"))
        far = labels.select(F.col("key").alias("next"), F.col("label").alias("jump"))
        moved = saved(stepped.join(far, "next", "left").select(
            "key", F.least("next", "jump").alias("label"), (F.least("next", "jump") != F.col("label")).alias("moved")), "labels")
        labels = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return labels


def _linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The ``pairs`` (a, b) whose shingle sets are similar enough."""
    common = F.size(F.array_intersect("left", "right"))
    return (pairs.join(sets.select(F.col("key").alias("a"), F.col("elements").alias("left")), "a")
            .join(sets.select(F.col("key").alias("b"), F.col("elements").alias("right")), "b")
            .where(F.least(F.size("left"), F.size("right")) >= similarity * F.greatest(F.size("left"), F.size("right")))
            .where(common >= similarity * (F.size("left") + F.size("right") - common)).select("a", "b"))


def _rarest(counts: np.ndarray, similarity: float):
    """The rarest elements of each set, as many as similar sets can't all miss, with their places by rarity."""
    def run(batches):
        for batch in batches:
            element, place, size = [], [], []
            for elements in batch.column(2):
                values = elements.values.to_numpy()
                first = len(values) - int(np.ceil(similarity * len(values) - 1e-9)) + 1
                element.append(values[np.lexsort((values, counts[values % COUNTERS]))[:first]])
                place.append(np.arange(len(element[-1]), dtype=np.int32))
                size.append(len(values))
            if element:
                of = np.repeat(np.arange(len(element)), [len(e) for e in element])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(of)), batch.column(1).take(pa.array(of)), pa.array(np.concatenate(element)),
                     pa.array(np.concatenate(place)), pa.array(np.array(size, np.int32)[of])],
                    names=["key", "label", "element", "place", "size"])

    return run


def unmet_pairs(sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of ``sets`` (key, label, elements) with different labels that may be similar enough.

    Similar sets share some of their rarest elements.  From the first that they
    share on, enough elements must be left in both to be similar, so a pair is only
    looked at where that holds.  Counters shared by several elements only make the
    order less sharp.
    """
    elements = sets.select(F.explode("elements").alias("element"))
    counts = np.zeros(COUNTERS, np.int64)
    for slot, n in elements.groupBy(F.pmod("element", F.lit(COUNTERS))).count().collect():  # at most COUNTERS rows
        counts[slot] = n
    rarest = saved(sets.select("key", "label", "elements").mapInArrow(
        _rarest(counts, similarity), "key binary, label binary, element int, place int, size int"), "rarest-shingles")
    # all sets of an element's main label are one class already, so only the others look for partners
    mixed = (rarest.groupBy("element", "label").agg(F.count("*").alias("n"))
             .groupBy("element").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.count("*").alias("labels"))
             .where("labels > 1").drop("labels"))
    mixed = saved(rarest.join(mixed, "element"), "mixed-shingles")
    side = lambda name: mixed.select("element", *(F.col(c).alias(f"{name}_{c}") for c in ("key", "label", "place", "size", "main")))
    left = F.least(F.col("x_size") - F.col("x_place"), F.col("y_size") - F.col("y_place"))
    return (side("x").where("x_label != x_main").join(side("y"), "element")
            .where("x_label != y_label and (y_label = y_main or x_key < y_key)")
            .where(left >= similarity / (1 + similarity) * (F.col("x_size") + F.col("y_size")) - 1e-6)
            .select(F.least("x_key", "y_key").alias("a"), F.greatest("x_key", "y_key").alias("b")).distinct())


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, weighted: bool = False,
                    id_column: str = "doc_id", text_column: str = "text", hubs: int = 8) -> DataFrame:
    """Class of near duplicates of every document.

    Returns ``id_column``, ``text_key`` (a digest of the text) and ``class_id``, the
    least id in the class.  Two documents are linked if the Jaccard similarity of
    their shingles of ``words`` words is at least ``similarity``; case and
    punctuation don't count, and in scripts without spaces each character is a word.
    With ``weighted``, repeated shingles count as often as they occur.  Linked
    documents and exact copies share a class.  Null counts as empty, and empty texts
    are copies of each other; a text of fewer words is one shingle; texts without any
    word only match exact copies.

    Within each band a document is first compared with the ``hubs`` most connected
    members, which covers every pair of a small group and joins most of a large one.
    Members of large groups that are still in different classes then meet by their
    rarest shingles, so no link between classes is lost; ``hubs`` only affects speed.
    """
    texts = docs.select(text_key(F.col(text_column)).alias("key"), F.xxhash64(id_column).alias("home"),
                        word_text(F.col(text_column)).alias("text"))
    owners = saved(docs.select(text_key(F.col(text_column)).alias("key"), F.col(id_column).alias("id"))
                   .groupBy("key").agg(F.min("id").alias("id")), "distinct-texts")
    bands = saved(texts.select("key", "text").mapInArrow(_bands(words, BANDS, ROWS, weighted),
                                                         "key binary, band long").distinct(), "bands")
    met = saved(bands.join(bands.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band"), "band-members")
    central = met.groupBy("key").agg(F.sum("size").alias("meetings"))
    order = Window.partitionBy("band").orderBy(F.desc("meetings"), "key")
    chosen = (met.join(central, "key").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= hubs).select("band", F.col("key").alias("hub")))
    pairs = saved(met.join(chosen, "band").where("key != hub")
                  .select(F.least("key", "hub").alias("a"), F.greatest("key", "hub").alias("b")).distinct(), "pairs")

    wanted = (met.select("key").distinct()
              .join(owners, "key").select("key", F.xxhash64("id").alias("home")))
    sets = saved(texts.join(wanted, ["key", "home"]).select("key", "text")
                 .mapInArrow(_sets(words, weighted), "key binary, elements array<int>"), "shingle-sets")
    labels = components(_linked(pairs, sets, similarity), "a", "b")

    large = (met.where(F.col("size") > hubs + 1).join(labels, "key", "left")
             .select("band", "key", F.coalesce("label", "key").alias("label")))
    apart = large.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least != most")
    apart = saved(large.join(apart, "band").select("key", "label").distinct().join(sets, "key"), "sets-apart")
    more = saved(_linked(unmet_pairs(apart, similarity), sets, similarity), "further-links")
    if not more.isEmpty():
        labels = components(more.unionByName(labels.select(F.col("key").alias("a"), F.col("label").alias("b"))), "a", "b")

    classes = owners.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    least = classes.groupBy("label").agg(F.min("id").alias("class_id"))
    named = classes.join(least, "label").select(F.col("key").alias("text_key"), "class_id")
    return (docs.select(id_column, text_key(F.col(text_column)).alias("text_key")).join(named, "text_key")
            .select(id_column, "text_key", "class_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each class of near duplicates, that of the least id, with all its columns."""
    classes = near_duplicates(docs, words, similarity, id_column=id_column, text_column=text_column)
    # a hash of the id, as null ids must meet too
    home, key = free_name(docs, "home"), free_name(docs, "key")
    chosen = (classes.groupBy("class_id").agg(F.min(F.struct(F.col(id_column).alias("id"), "text_key")).alias("best"))
              .select(F.xxhash64("best.id").alias(home), F.col("best.text_key").alias(key)))
    marked = docs.withColumns({home: F.xxhash64(id_column), key: text_key(F.col(text_column))})
    return marked.join(chosen, [home, key], "left_semi").dropDuplicates([home, key]).drop(home, key)
