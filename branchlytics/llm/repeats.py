"""Remove long passages that occur more than once in a corpus.

Every window of ``width`` bytes is a suffix cut to that depth.  The windows are
split by one digit after another, from the most significant, and a window alone
in its group drops out; those that share all digits are the repeated ones.

* The first digit is the least fingerprint of the short grams in the window.
  Neighbouring windows mostly share it, so a whole block of them is one row.
* Blocks with equal bytes hold the same windows and are settled together.
* Where one digit has different blocks, one block of each kind is split into
  parts with a longer digit, and those at last into single windows.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from branchlytics.llm.common import Fingerprints, mix, saved, slices, text_key

GRAM = 32
PART = 16
COMMON = 1000  # a digit is common if more than one in so many blocks has it


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _blocks(width: int, gram: int):
    """Runs of windows with the same first digit: first start, number of windows, digit, content."""

    def run(batches):
        prints = Fingerprints()
        for batch in batches:
            for first, _, data, rows in slices(batch.column(2)):
                if len(data) < width:
                    continue
                prints.load(data)
                at = np.arange(len(data) - gram + 1)
                each, span, grams = prints(at, at + gram), 1, width - gram + 1
                least = each
                while span * 2 <= grams:
                    least = np.minimum(least[:-span], least[span:])
                    span *= 2
                least = np.minimum(least[:len(data) - width + 1], least[grams - span:])
                room = np.zeros(len(data) + 1, np.int8)  # windows must not cross rows
                fit = np.flatnonzero(np.diff(rows) >= width)
                room[rows[fit]] += 1
                room[rows[fit + 1] - width + 1] -= 1
                start = np.flatnonzero(np.cumsum(room[:-1], dtype=np.int8))
                if not len(start):
                    continue
                digit = least[start]
                # a block also ends where its least gram leaves, so no window occurs twice in one block
                new = np.flatnonzero((start[1:] != start[:-1] + 1) | (digit[1:] != digit[:-1])
                                     | (each[start[:-1]] == digit[:-1])) + 1
                new = np.concatenate([[0], new])
                count = np.diff(np.append(new, len(start)))
                start, digit = start[new], digit[new]
                row = np.searchsorted(rows, start, "right") - 1
                taken = pa.array(row + first)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(taken), batch.column(1).take(taken),
                    pa.array((start - rows[row]).astype(np.int64)), pa.array(count.astype(np.int64)),
                    _signed(digit), _signed(prints(start, start + count - 1 + width)),
                ], names=["key", "home", "start", "windows", "digit", "content"])

    return run


def _parts(width: int, gram: int, step: int):
    """Split listed blocks into parts of at most ``step`` windows, aligned to the block's least gram.

    The next digit is what all windows of such a part share; the content is all their bytes.
    """

    def run(batches):
        prints = Fingerprints()
        for batch in batches:
            key, home, text, spots = (batch.column(i) for i in range(4))
            for row in range(batch.num_rows):
                prints.load(np.frombuffer(text[row].as_py().encode(), np.uint8))
                fields = spots[row].values
                start, count = (fields.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                least = [last + int(np.argmin(prints(grams := np.arange(last, last + width - gram + 1), grams + gram)))
                         for last in (start + count - 1).tolist()]
                spot = np.repeat(np.arange(len(start)), count)
                at = np.arange(count.sum()) + (start - np.cumsum(count) + count)[spot]
                part = (np.array(least)[spot] - at) // step
                new = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (spot[1:] != spot[:-1])]))
                count = np.diff(np.append(new, len(at)))
                at, spot, part = at[new], spot[new], part[new]
                latest = np.array(least)[spot] - part * step
                end = at + count - 1 + width
                taken = pa.array(np.full(len(at), row))
                yield pa.RecordBatch.from_arrays([
                    key.take(taken), home.take(taken), pa.array(at), pa.array(count),
                    _signed(prints(latest, latest - step + 1 + width)),
                    _signed(mix(prints(at, end) ^ mix(prints(at, (at + end) // 2)))),
                    fields.field(2).take(pa.array(spot)),
                ], names=["key", "home", "start", "windows", "digit", "content", "alone"])

    return run


def _cut(width: int, keep_text: bool):
    def run(batches):
        for batch in batches:
            texts, starts, counts = (batch.column(i) for i in (1, 2, 3))
            out = []
            for row in range(batch.num_rows):
                data = texts[row].as_py().encode()
                spans: list[list[int]] = []
                if starts[row].is_valid:
                    begin, many = (np.asarray(c[row].values) for c in (starts, counts))
                    for i in np.argsort(begin, kind="stable").tolist():
                        a, b = int(begin[i]), int(begin[i] + many[i] - 1 + width)
                        if spans and a <= spans[-1][1]:
                            spans[-1][1] = max(spans[-1][1], b)
                        else:
                            spans.append([a, b])
                edges = [0, *(x for s in spans for x in s), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(),
                            kept.decode(errors="ignore") if keep_text else None))
            columns = list(zip(*out)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=[batch.schema.names[0], "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])

    return run


def remove_repeats(docs: DataFrame, width: int = 400, id_column: str = "doc_id",
                   text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """Remove every byte covered by a ``width``-byte string that also starts anywhere else.

    Strings lie within one document, overlap freely, and are judged on the input.
    Returns per row ``id_column``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept_sha256`` of the remaining bytes and ``kept_text`` (without
    characters that a cut splits; null unless ``keep_text``).  Null counts as empty;
    texts shorter than ``width`` stay whole; all copies of a longer repeated text go;
    repeated rows are copies too.  Other columns are ignored.
    """
    texts = docs.select(text_key(F.col(text_column)).alias("key"), F.xxhash64(id_column).alias("home"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.col(id_column).alias("id"))
    gram = min(GRAM, width)
    place = "key binary, home long, start long, windows long, digit long, content long"
    blocks = saved(texts.select("key", "home", "text").mapInArrow(_blocks(width, gram), place), "blocks")
    blocks = blocks.withColumn("alone", F.lit(True))
    repeated = []
    for step in (PART, 1, 0):
        digits = saved(blocks.groupBy("digit").agg(F.count("*").alias("size"), F.min("content").alias("low"),
                                                    F.max("content").alias("high"))
                       .where("size > 1").select("digit", "size", (F.col("low") != F.col("high")).alias("mixed")), "digits")
        # blocks of a common digit stay where they are; fewer than COMMON digits can be common, so those are sent around
        common = F.col("size") * COMMON > blocks.count()
        hot, others = digits.where(common).drop("size"), digits.where(~common).drop("size")
        met = saved(blocks.join(F.broadcast(hot), "digit").unionByName(
            blocks.join(F.broadcast(hot.select("digit")), "digit", "left_anti").join(others, "digit")), "repeated-digits")
        kinds = saved(met.where("mixed").groupBy("digit", "content").agg(
            ((F.count("*") == 1) & F.min("alone")).alias("alone"),
            F.min(F.struct("key", "home", "start", "windows")).alias("at")), "block-kinds")
        shared = kinds.where("NOT alone").select("digit", "content")
        repeated += [met.where("alone AND NOT mixed").select("key", "start", "windows"),
                     met.where("alone AND mixed").join(shared, ["digit", "content"], "left_semi")
                     .select("key", "start", "windows")]
        if not step:
            break
        # blocks that differ under one digit may still share some of their windows
        spots = (kinds.groupBy("at.key", "at.home")
                 .agg(F.collect_list(F.struct("at.start", "at.windows", "alone")).alias("spots")))
        source = saved((texts if step == PART else source.drop("spots"))
                       .join(spots, ["key", "home"]).select("key", "home", "text", "spots"), "split-texts")
        blocks = saved(source.mapInArrow(_parts(width, gram, step), f"{place}, alone boolean"), "blocks")
    runs = (reduce(DataFrame.unionByName, repeated)
            .groupBy("key").agg(F.collect_set(F.struct("start", "windows")).alias("runs")))
    found = texts.join(runs, "key", "left").select("id", "text", "runs.start", "runs.windows")
    kind = docs.schema[id_column].dataType.simpleString()
    return found.mapInArrow(_cut(width, keep_text), f"id {kind}, n_bytes long, n_removed long, n_spans long, "
                            "kept_sha256 string, kept_text string").withColumnRenamed("id", id_column)
