"""Pack tokenised documents into training sequences of a fixed length.

Pieces are packed by best fit where they lie; sequences that come out nearly
full are finished, and the others move on as single items to a round of fewer,
larger tasks, until one task holds what is left or packing gains nothing more.
"""

from __future__ import annotations

import base64
import math
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from branchlytics.llm.common import saved

# How the vocabulary's text is split before merging; published with the vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NEARLY_FULL = 0.999
TASK_ITEMS = 250_000  # pieces or open sequences that one task packs at a time
PLACES = "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, fill long"


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item: largest first, each into the fullest bin that has room."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    free: dict[int, list[int]] = {}
    rooms = made = 0  # bit r of rooms: some bin has r tokens left
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        bins[i], offsets[i] = chosen, capacity - room
        if left := room - size:
            free.setdefault(left, []).append(chosen)
            rooms |= 1 << left
    return bins, offsets


def _tokenise(ranks_file: str, capacity: int, end_id: int):
    with open(ranks_file, "rb") as f:
        ranks = f.read()

    def run(batches):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines())
        coder = tiktoken.Encoding("corpus", pat_str=SPLIT, special_tokens={},
                                  mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
        number = TaskContext.get().partitionId() << 36
        for batch in batches:
            rows, piece, start, length, crc = [], [], [], [], []
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*coder.encode_ordinary(text.as_py() or ""), end_id], "<u4")
                at, part = 0, 0
                while at < len(ids):
                    end = at + ((len(ids) - at) % capacity or capacity)
                    rows.append(row)
                    piece.append(part)
                    start.append(at)
                    length.append(end - at)
                    crc.append(zlib.crc32(ids[at:end]))
                    at, part = end, part + 1
            numbers = np.arange(number, number + len(rows))
            number += len(rows)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                *(pa.array(x, pa.int64()) for x in (start, length, crc, numbers, np.zeros(len(rows)), length)),
            ], names=[batch.schema.names[0], *(c.split()[0] for c in PLACES.split(", "))])

    return run


def _pack(capacity: int, level: int, task_items: int):
    def packed(batches, number):
        table = pa.Table.from_batches(batches)
        old, offset, length = (table[c].to_numpy() for c in ("sequence_id", "offset", "length"))
        _, item = np.unique(old, return_inverse=True)
        bins, shift = best_fit(np.bincount(item, length).astype(np.int64), capacity)
        bins = bins[item]
        new = {"sequence_id": bins + number, "offset": offset + shift[item],
               "fill": np.bincount(bins, length).astype(np.int64)[bins]}
        for name, values in new.items():
            table = table.set_column(table.schema.get_field_index(name), name, pa.array(values, pa.int64()))
        return table.to_batches(), number + len(table)

    def run(batches):
        number = (level << 56) + (TaskContext.get().partitionId() << 36)
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if level == 1 and rows >= task_items:  # later rounds need the whole of each sequence
                done, number = packed(held, number)
                yield from done
                held, rows = [], 0
        if rows:
            yield from packed(held, number)[0]

    return run


def pack_documents(docs: DataFrame, ranks_file: str | None = None, capacity: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text",
                   task_items: int = TASK_ITEMS) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    Returns one row per piece: ``id_column``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  A document is its tokens and
    ``end_id``; null counts as empty and gives the one end token.  Only documents
    longer than ``capacity`` are cut: the first piece takes the odd length, the
    others fill a sequence.  Repeated rows are packed each; an empty table gives
    an empty result; other columns are ignored.  ``ranks_file`` is the
    vocabulary, by default ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``.
    """
    ranks_file = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    narrow = docs.select(id_column, F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    schema = f"`{id_column}` {narrow.schema[0].dataType.simpleString()}, {PLACES}"
    pieces = saved(narrow.mapInArrow(_tokenise(ranks_file, capacity, end_id), schema), "pieces")

    done, left, level = [pieces.where(F.col("length") == capacity)], pieces.where(F.col("length") < capacity), 1
    items = left.count()
    while items:
        # the first round takes rows where they lie; later ones bring a sequence's rows together in fewer tasks
        tasks = math.ceil(items / task_items)
        dealt = left if level == 1 else left.repartition(tasks, "sequence_id")
        packed = saved(dealt.mapInArrow(_pack(capacity, level, task_items), schema), f"packed-{level}")
        if tasks == 1 and level > 1:
            done.append(packed)
            break
        full = F.col("fill") >= NEARLY_FULL * capacity
        open_ = packed.where(~full & (F.col("offset") == 0)).count()  # one row of each sequence
        if level > 1 and open_ > 0.99 * items:
            done.append(packed)
            break
        done.append(packed.where(full))
        left, items, level = packed.where(~full), open_, level + 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.drop("fill")
