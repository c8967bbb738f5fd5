"""Find e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Four patterns give the certain cases.  A linear-chain conditional random field
over word shapes adds cases written in other ways, such as a phone number
without a country code.  It learns from the small labelled table below.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
REACH = 60  # characters on both sides of a digit or @ that the model looks at
LONG = 20 * REACH  # a longer stretch ends at the next place that no number crosses
BETWEEN = re.compile(r"[,;|]|[^\W\d_]{2,}")
TOKEN = re.compile(r"[^\W\d_]+|\d+|[^\w\s]|_")

# Made-up training rows; personal data stands in [kind ...].
LABELLED = """
call us at [phone 555-210-4477] before noon
my number is [phone (555) 318-2204] at home
phone: [phone 030 4455 9182] or write
Tel. [phone 0171-5558821] ab neun Uhr
reach me on [phone 555.771.3920] today
fax [phone (040) 555 1290] is off
telefono [phone 0034 555 902 118] por la tarde
the desk has [phone 555-0142-338] as its line
ring [phone +1 (555) 010-2377] and ask
write to [email ann.lee@example.com] soon
mail [email info-desk@shop.example] for help
contact [email j_doe7@mail.example.org] please
send it to [email sales@localhost] only
server [ip 10.20.30.40] is down
from [ip 192.168.7.12] at night
host [ip 172.16.0.9:8080] answered
card [card 4111 1111 1111 1111] was charged
pay with [card 5500-0000-0000-0004] now
card no. [card 4000.0000.0000.0002] expires soon
number [card 378282246310005] on file
in 2024 we sold 1200 units
on 2024-05-12 at 14:30 the train left
from 12.05.2024 to 31.05.2024 it was closed
version 3.11.2 came after 3.10
pages 112-118 and 240-251 of the book
the price is 1,299.00 or 45.50 a month
order 20394857 has 3 items
room 12, floor 3, building 7
chapter 4.2.1 and section 10.3.2 explain it
between 1998-2004 about 15 000 people moved
it costs $ 40 - 60 in 10 - 12 shops
score 21-19, 18-21 and 15-12
isbn 978-3-16-148410-0 is sold out
about 3 500 000 people live here
see @ the corner of 5th street
a = b + 10 * ( 20 - 3 )
population 83 200 000 in 2021
the code 8842 - 11 is old
[phone 555-210-4477]
[phone (555) 318-2204]
[phone 555.771.3920]
[phone 555 210 4477]
[phone 030 4455 9182]
[phone 0171-5558821]
[phone 020 7946 0958]
[phone 555-210-4477], [phone 555-318-2204], [phone 555-771-3920]
[phone (555) 210-4477]; [phone (555) 318-2204]
[phone 020 7946 0958], [phone 030 4455 9182]
Ann Lee [phone 555-210-4477]
Ann Lee, [phone 555-210-4477], Leeds
Ann Lee: [phone (555) 318-2204]
Office - [phone 020 7946 0958]
Bob [phone 0171-5558821] Carl [phone 0172-5554410]
we can be found under [phone 555-318-2204].
her mobile, [phone 0171 5558821], is new
any questions? [phone 555-210-4477]!
the office ([phone 555-210-4477]) opens at 9
[email info@localhost]
Ann Lee, [email ann@intranet], Leeds
reach [email root@mailhost] or [email admin@mailhost] for access
[ip 10.20.30.40:443]
card [card 4111.1111.1111.1111], valid to 12/27
[card 4111 1111 1111 1111]
2024-05-12
12.05.2024
2024-05-12, 2024-05-13, 2024-05-14
2024-05-12 14:30:05 started
1998-2004
1,299.00
112-118, 240-251, 300-312
15 000 000
10 000, 20 000, 30 000
3.11.2
978-3-16-148410-0
isbn 978-0-306-40615-7, second edition
0-306-40615-2
the vote was 215-210 in 2019
results: 3-1, 2-2, 0-4
section 12.4.1, table 3
in 1914-1918 and 1939-1945
lat 52.5200, lon 13.4050
52.520008 13.404954
part no. 4410-22-817 fits
invoice 2024-000-1187 was paid
order 113-5558821-2204417 left the shop
1 2 3 4 5 6 7 8 9 10
100 200 300 400
x = 120 - 45 - 30
between 555 and 771 people came
room 210, 4477 steps away
$ 1 250 000 in 2021, $ 1 400 000 in 2022
at 10:30, 11:45 and 12:15
ratio 16:9, 1920x1080 pixels
@ann and @bob wrote
[phone 555-210-4477] and [phone 555-318-2204] and [phone 555-771-3920]
[phone 020 7946 0958] or [phone 030 4455 9182] or [phone 040 5551 2900]
office: [phone 020 7946 0958]
her new one: [phone 0171 555 8821], since May
key = " 7702344ead31d5951ffa62 " ;
commit 4410227b9 and 88213304cafe12
file a5558821.txt, img_20240512.jpg
meet @ 10 or @ 12
"""


def _shape(token: str) -> str:
    if token.isdigit():
        return f"digits{min(len(token), 9)}"
    if token.isalpha():
        low = token.lower()
        return f"word {low}" if low in CUES else "letters"
    return token


CUES = {"tel", "telefono", "phone", "call", "number", "ring", "fax", "reach", "card", "pay", "server", "host", "from", "mail",
        "write", "isbn", "pages", "order", "in", "to", "version"}


def _features(text: str) -> tuple[list[tuple[int, int]], list[list[str]]]:
    """Position of each token, and its features: its own shape and those around it, with gaps."""
    found = list(TOKEN.finditer(text))
    shapes = ["start", "start", *(_shape(m[0]) for m in found), "end", "end"]
    gaps = ["joined" if a.end() == b.start() else "apart" for a, b in zip(found, found[1:])]
    gaps = ["apart", *gaps, "apart"]
    return [m.span() for m in found], [
        ["any", f"0 {shapes[i + 2]}", f"-1 {shapes[i + 1]} {gaps[i]}", f"+1 {shapes[i + 3]} {gaps[i + 1]}",
         f"-2 {shapes[i]}", f"+2 {shapes[i + 4]}", f"-1 0 {shapes[i + 1]} {shapes[i + 2]}", f"0 +1 {shapes[i + 2]} {shapes[i + 3]}"]
        for i in range(len(found))]


class ShapeModel:
    """Linear-chain CRF with one label per kind and one for other text (0)."""

    def __init__(self, table: str = LABELLED, steps: int = 150, rate: float = 0.1):
        sequences, labels = [], []
        for line in table.strip().splitlines():
            plain, marks = "", []
            for piece in re.split(r"(\[\w+ [^\]]+\])", line):
                kind, _, value = piece[1:-1].partition(" ") if piece[:1] == "[" else ("", "", piece)
                marks += [KINDS.index(kind) + 1 if kind else 0] * len(value)
                plain += value
            spans, features = _features(plain)
            sequences.append(features)
            labels.append([marks[a] for a, _ in spans])
        names = sorted({f for s in sequences for t in s for f in t})
        self.number = {name: i + 1 for i, name in enumerate(names)}  # 0: not seen in training
        n = len(KINDS) + 1
        self.weights, self.moves = np.zeros((len(names) + 1, n)), np.zeros((n, n))
        x, size = self._ids(sequences)
        y = np.zeros(x.shape[:2], int)
        for i, row in enumerate(labels):
            y[i, :len(row)] = row
        live = np.arange(x.shape[1]) < size[:, None]
        sums = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        for _ in range(steps):
            slopes = self._slopes(x, y, live)
            for weights, slope, total in zip((self.weights, self.moves), slopes, sums):
                slope = slope - 0.02 * weights
                total += slope * slope
                weights += rate * slope / (np.sqrt(total) + 1e-6) * 3
            self.weights[0] = 0

    def _ids(self, sequences: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        size = np.array([len(s) for s in sequences])
        ids = np.zeros((len(sequences), max(size, default=0), 8), int)
        for i, s in enumerate(sequences):
            if s:
                ids[i, :len(s)] = [[self.number.get(f, 0) for f in t] for t in s]
        return ids, size

    def _slopes(self, x: np.ndarray, y: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the labels' log likelihood, by a forward and a backward pass."""
        total = lambda a, axis: np.logaddexp.reduce(a, axis=axis)
        own = self.weights[x].sum(axis=2)
        rows, steps, n = own.shape
        ahead, back = np.zeros_like(own), np.zeros_like(own)
        ahead[:, 0] = own[:, 0]
        for t in range(1, steps):
            moved = total(ahead[:, t - 1, :, None] + self.moves, 1) + own[:, t]
            ahead[:, t] = np.where(live[:, t, None], moved, ahead[:, t - 1])
        for t in range(steps - 2, -1, -1):
            moved = total(self.moves + (own[:, t + 1] + back[:, t + 1])[:, None, :], 2)
            back[:, t] = np.where(live[:, t + 1, None], moved, 0)
        whole = total(ahead[:, -1], 1)
        error = (np.eye(n)[y] - np.exp(ahead + back - whole[:, None, None])) * live[..., None]
        weights = np.zeros_like(self.weights)
        np.add.at(weights, x, error[:, :, None, :])
        both = live[:, 1:]
        pair = np.exp(ahead[:, :-1, :, None] + self.moves + (own + back)[:, 1:, None, :] - whole[:, None, None, None])
        moves = -(pair * both[..., None, None]).sum(axis=(0, 1))
        np.add.at(moves, (y[:, :-1][both], y[:, 1:][both]), 1)
        return weights, moves

    def label(self, sequences: list[list[list[str]]]) -> list[np.ndarray]:
        """Most likely labels of each sequence: Viterbi over all of them at once."""
        x, size = self._ids(sequences)
        own = self.weights[x].sum(axis=2)
        rows, steps, n = own.shape
        best, came = own[:, 0].copy() if steps else np.zeros((rows, n)), np.zeros((rows, steps, n), int)
        came[:] = np.arange(n)
        for t in range(1, steps):
            live = t < size
            choice = best[:, :, None] + self.moves
            came[live, t] = choice.argmax(axis=1)[live]
            best[live] = (choice.max(axis=1) + own[:, t])[live]
        out, at = np.zeros((rows, steps), int), best.argmax(axis=1)
        for t in range(steps - 1, -1, -1):
            out[:, t] = at
            at = came[np.arange(rows), t, at]
        return [out[i, :size[i]] for i in range(rows)]


def _luhn(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def certain_spans(text: str) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0]) if kind in ("card", "phone") else ""
            if (kind == "email" or kind == "ip" and all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and _luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((kind, *m.span()))
    return out


def _stretches(text: str) -> list[tuple[int, int]]:
    """Parts of the text around digits and @, each within a line; none begins or ends inside a number."""
    near: list[list[int]] = []
    line = last = 0
    for m in re.finditer("[0-9@]+", text):
        newline = text.rfind("\n", last, m.start()) + 1
        line = max(line, newline)
        a, b = max(line, m.start() - REACH), m.end() + REACH
        if near:
            near[-1][1] = min(near[-1][1], newline or len(text))
        gap = BETWEEN.search(text, last, m.start()) if near and m.end() - near[-1][0] > LONG else None
        if gap and a < near[-1][1]:
            near[-1][1] = a = gap.end()
        if near and a < near[-1][1]:
            near[-1][1] = b
        else:
            near.append([a, b])
        last = m.end()
    if near:
        end = text.find("\n", last)
        near[-1][1] = min(near[-1][1], end if end >= 0 else len(text))
    return [(a, b) for a, b in near]


def _merged(spans: list[tuple]) -> tuple[list[int], list[int]]:
    """Starts and ends of the parts that ``spans`` cover, in order."""
    starts: list[int] = []
    ends: list[int] = []
    for _, start, end, _ in sorted(spans, key=lambda s: s[1]):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def _meets(covered: tuple[list[int], list[int]], start: int, end: int) -> bool:
    at = bisect_right(covered[1], start)
    return at < len(covered[0]) and covered[0][at] < end


def find_spans(texts: list[str], model: ShapeModel) -> list[list[tuple[str, int, int, bool]]]:
    """Spans of each text in order of start and kind; the last field tells the certain ones."""
    found, places, sequences = [], [], []
    for row, text in enumerate(texts):
        found.append([])
        if not re.search("[0-9@]", text):
            continue
        found[row] = [(*span, True) for span in certain_spans(text)]
        for a, b in _stretches(text):
            spans, features = _features(text[a:b])
            places.append((row, a, spans))
            sequences.append(features)
    certain = [_merged(spans) for spans in found]
    order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
    for part in (order[i:i + 256] for i in range(0, len(order), 256)):
        for i, labels in zip(part, model.label([sequences[i] for i in part])):
            row, base, spans = places[i]
            edges = np.flatnonzero(np.diff(labels, prepend=0, append=0))
            for a, b in zip(edges[:-1], edges[1:]):
                kind = KINDS[labels[a] - 1]
                start, end = base + spans[a][0], base + spans[b - 1][1]
                value = texts[row][start:end]
                digits = sum(c.isdigit() for c in value)
                if (labels[a] and {"email": "@" in value[1:-1], "ip": value.count(".") == 3 and digits >= 4,
                                   "card": 14 <= digits <= 19 and _luhn(re.sub("[^0-9]", "", value)), "phone": 7 <= digits <= 15}[kind]
                        and not _meets(certain[row], start, end)):
                    found[row].append((kind, start, end, False))
    return [sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2])) for spans in found]


def _list(model: ShapeModel):
    def run(batches):
        for batch in batches:
            spans = find_spans(batch.column(1).to_pylist(), model)
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_())]))
            rows = [[dict(zip(("kind", "start", "end", "certain"), s)) for s in row] for row in spans]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=["id", "spans"])

    return run


def _mask(model: ShapeModel, column: int):
    def run(batches):
        for batch in batches:
            texts = batch.column(column).to_pylist()
            for row, spans in enumerate(find_spans([t or "" for t in texts], model)):
                parts, at = [], 0
                for kind, start, end, _ in spans:
                    if start >= at:
                        parts += [texts[row][at:start], f"<{kind}>"]
                    at = max(at, end)
                if parts:
                    texts[row] = "".join(parts) + texts[row][at:]
            yield batch.set_column(column, batch.schema.field(column), pa.array(texts, batch.schema.field(column).type))

    return run


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data in every text: ``id_column`` and ``spans``, an array of kind, start, end and certain.

    Positions count characters; the end is exclusive.  ``certain`` marks what a
    pattern found, the others come from the model and never overlap those.  Null
    and empty texts have no spans; repeated rows are searched each; other columns
    are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
            .mapInArrow(_list(ShapeModel()), f"id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,certain:boolean>>")
            .withColumnRenamed("id", id_column))


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with personal data in the text replaced by ``<kind>``; null stays null."""
    return docs.mapInArrow(_mask(ShapeModel(), docs.columns.index(text_column)), docs.schema)
