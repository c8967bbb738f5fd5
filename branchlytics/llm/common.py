"""Shared pieces: tables kept between steps, and byte-range fingerprints in numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from branchlytics.session import fresh_dir

CHUNK_BYTES = 1 << 20  # texts are worked on in slices of about this size
# Any character that may be no letter, or of a script written without spaces; most Latin texts have none.
UNUSUAL = r"[\x{80}-\x{BF}\x{D7}\x{F7}\x{2B0}-\x{10FFFF}]"
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}&&\P{M}]\p{M}*"


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Later steps then start from stored rows: nothing is computed twice, and a
    lost executor costs only the tasks it was running.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_key(text: Column) -> Column:
    """16-byte digest that equal texts share; a null text counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def word_text(text: Column) -> Column:
    """Lower-case text for ``word_bounds``: all punctuation and spaces beyond ASCII are blanks.

    In scripts written without spaces each character is a word.  Invisible marks such
    as soft hyphens are left out; a null text is empty.
    """
    text = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.regexp_replace(F.regexp_replace(text, r"\p{Cf}+", ""), r"[^\p{L}\p{M}\p{N}\x00-\x7F]+", " ")
    return F.when(text.rlike(UNUSUAL), F.regexp_replace(spaced, UNSPACED, " $0 ")).otherwise(text)


def slices(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole rows of about ``limit`` bytes.

    Yields first row, last row (exclusive), their UTF-8 bytes and the row
    boundaries within them.  Nulls count as empty.
    """
    column = column.fill_null("").cast(pa.large_binary())
    if not len(column):
        return
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1)
        yield first, last, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Fingerprints:
    """64-bit fingerprints of any byte ranges of a loaded text slice.

    A polynomial hash: prefix sums make every range cost a few operations,
    whatever its length, and equal ranges have equal values everywhere.
    """

    BASE = 0x9E3779B97F4A7C15

    def __init__(self):
        self.codes = mix(np.arange(1, 257)) | np.uint64(1)
        self.power = self.inverse = np.ones(1, np.uint64)

    def load(self, data: np.ndarray) -> None:
        n = len(data) + 1
        if len(self.power) < n:
            for name, step in (("power", self.BASE), ("inverse", pow(self.BASE, -1, 1 << 64))):
                steps = np.full(n, step, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(self.codes[data] * self.power[:n - 1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def word_bounds(data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word: a run of letters, digits or non-ASCII characters.

    Words never cross rows.
    """
    kind = np.zeros(256, bool)
    kind[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
    inside = kind[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = rows[1:-1][(rows[1:-1] > 0) & (rows[1:-1] < len(data))]
    begins[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(rows, start, "right") - 1
