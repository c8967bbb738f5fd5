"""Each corpus operator against a brute-force version on small rows made up for the test."""

import hashlib
import itertools
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from branchlytics.llm import language, leaks, near, packing, pages, personal, quality, repeats, search, shards

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in ("a", "e", "ir", "on") for c in ("l", "st", "m", "nd", "rä")]
DOCS = "doc_id long, text string, `class_id` string, sequence_id int"


def prose(seed: int, words: int) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Nulls, empty and very long texts, ties, repeated rows and shared passages."""
    shared = prose(1, 90)
    rows = [None, "", " ", "a", prose(2, 30_000), "x" * 1500, "ab cd " * 200]
    rows += [prose(10 + i, 60 + i) for i in range(30)]
    rows += [prose(50 + i, 20) + " " + shared + " " + prose(80 + i, 15 + i) for i in range(6)]
    rows += [prose(12, 62)] * 3
    base = prose(99, 300).split()
    for i in range(12):
        copy = list(base)
        copy[20 * i] = "changed"
        rows.append(" ".join(copy))
    return [(i, t) for i, t in enumerate(rows)] + [(7, prose(10, 60))]  # the last row repeats an earlier one


@pytest.fixture(scope="module")
def docs(spark, texts):
    # the last two columns clash with names that operators use themselves
    return spark.createDataFrame([(i, t, "mine", 5) for i, t in texts], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_packing_places_every_token_once(docs, texts, empty):
    from tokenizers import Tokenizer
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array(coder.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t in texts}
    for task_items in (250_000, 8):  # one task, and several rounds of small ones
        rows = packing.pack_documents(docs, capacity=256, task_items=task_items).collect()
        sequences, pieces = defaultdict(list), defaultdict(set)
        for r in rows:
            assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length])
            sequences[r.sequence_id].append((r.offset, r.length))
            pieces[r.doc_id].add((r.piece, r.start, r.length))
        for places in sequences.values():
            at = 0
            for offset, length in sorted(places):
                assert offset == at
                at += length
            assert at <= 256
        for i, parts in pieces.items():
            assert sum(length for _, _, length in parts) == len(ids[i])
            assert [length for _, _, length in sorted(parts)][1:] == [256] * (len(parts) - 1)
        total = sum(r.length for r in rows)
        assert len(sequences) <= 1.1 * total / 256 + 1
    assert packing.pack_documents(empty).count() == 0


@pytest.mark.parametrize("width", [60, 400])
def test_repeats_match_every_window(docs, texts, empty, width):
    data = [(t or "").encode() for _, t in texts]
    seen = Counter(d[i:i + width] for d in data for i in range(len(d) - width + 1))
    want = Counter()
    for (key, _), d in zip(texts, data):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - width + 1):
            if seen[d[i:i + width]] > 1:
                gone[i:i + width] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone])
        want[key, len(d), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()] += 1
    got = Counter(tuple(r)[:5] for r in repeats.remove_repeats(docs, width).collect())
    assert got == want
    assert repeats.remove_repeats(empty).count() == 0


def _similar(a: str, b: str) -> float:
    def parts(t):
        words = re.findall(r"[^\W_]+", (t or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    x, y = parts(a), parts(b)
    return 1.0 if (a or "") == (b or "") else len(x & y) / max(1, len(x | y))


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    label = list(range(len(texts)))
    for i, (_, a) in enumerate(texts):
        for j in range(i):
            if label[i] != label[j] and _similar(a, texts[j][1]) >= 0.8:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    least = {g: min(texts[i][0] for i in range(len(texts)) if label[i] == g) for g in set(label)}
    got = Counter((r.doc_id, r.class_id) for r in near.near_duplicates(docs).collect())
    assert got == Counter((key, least[g]) for (key, _), g in zip(texts, label))
    assert near.near_duplicates(empty).count() == 0
    kept = near.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(label))


def test_links_far_from_the_hubs_are_found(spark):
    # twins in a crowd that shares all its blocks: every band is large, and few twins hold its only hub
    chance, blocks, rows = random.Random(4), [prose(i, 10) for i in range(60)], []
    for i in range(150):
        order = chance.sample(range(60), 60)
        rows += [(2 * i + j, " ".join(blocks[k] for k in sorted(order[:48 - 4 * j]))) for j in range(2)]
    sets = [set(zip(*(t.split()[k:] for k in range(5)))) for _, t in rows]
    links = {(a, b) for a in range(300) for b in range(a) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    assert len(links) > 100
    least = list(range(300))
    for a, b in sorted(links) * 3:
        least[a] = least[b] = min(least[a], least[b])
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near.near_duplicates(docs, hubs=1).collect()} == dict(enumerate(least))


def test_near_duplicates_in_other_typography_and_scripts(spark):
    plain = " ".join(prose(i, 12) + " don't - stop" for i in range(12))
    curly = plain.replace("'", "\u2019").replace(" - ", "\u2014").replace("stop ", "st\u00adop\u00a0")
    chance = random.Random(3)
    signs = ["".join(chr(chance.randrange(0x4E00, 0x5E00)) for _ in range(60)) for _ in range(8)]
    changed = [s[:30] + "\u6c34" + s[31:] for s in signs]  # one character in each paragraph
    rows = [(1, plain), (2, curly), (3, "\u3002".join(signs)), (4, "\uff0c".join(changed)), (5, prose(900, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near.near_duplicates(docs).collect()} == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5}


def test_dart_signatures_estimate_weighted_similarity():
    chance = np.random.default_rng(5)
    element = np.arange(1, 301).astype(np.uint64)
    a, b = chance.uniform(0.2, 4, 300), chance.uniform(0.2, 4, 300)
    signature = near.dart_signatures(np.repeat([0, 1], 300), np.tile(element, 2), np.concatenate([a, b]), 2, 4000)
    assert (signature != 0).all()
    assert abs((signature[0] == signature[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_language_is_told_on_unseen_texts(spark, empty):
    sounds = {"aa": "ba lo mi tu re ka", "bb": "sch ung ein ver lich", "cc": "ção nho lhe dos"}
    rows = []
    for i in range(240):
        lang = sorted(sounds)[i % 3]
        chance = random.Random(i)
        rows.append((i, " ".join("".join(chance.choices(sounds[lang].split(), k=3)) for _ in range(12)), lang))
    rows += [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 .. 34", "bb"), (1003, "schung" * 3000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify_language(docs, docs.doc_id < 120).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:240])
    assert [got[i].lang_pred for i in range(1000, 1004)] == ["und", "und", "und", "bb"]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language.identify_language(docs, docs.doc_id < 0)
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_word_probability_sums_all_segmentations():
    pieces = [b"a", b"b", b"ab", b"ba"]
    chance = np.array([[0.1], [0.2], [0.3], [0.4], [0]])
    model = language.PieceModel(pieces, chance)
    start, length, _, _ = model.words(np.frombuffer(b"aba", np.uint8), np.array([0, 3]))
    assert model.forward(start, length)[0, 0] == pytest.approx(0.1 * 0.2 * 0.1 + 0.3 * 0.1 + 0.1 * 0.4)
    used = model.expected(start, length, np.ones((1, 1)))
    whole = 0.002 + 0.03 + 0.04
    assert used[:4, 0] == pytest.approx([(0.004 + 0.03 + 0.04) / whole, 0.002 / whole, 0.03 / whole, 0.04 / whole])


@pytest.mark.parametrize("shard_rows", [8192, 40])
def test_vector_search_matches_all_products(spark, shard_rows):
    chance = np.random.default_rng(3)
    rows = [(i, [float(x) for x in chance.normal(size=6)]) for i in range(200)]
    rows += [(200 + i, rows[100][1]) for i in range(30)]  # ties
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (400, [float("nan")] * 6), (500, [float("inf")] * 6), (302, [1.0]), (303, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = {tuple(r) for r in search.top_inner_products(table, table.vec_id % 50 == 0, 10, shard_rows=shard_rows).collect()}
    ints = {i: np.floor(np.array(v, np.float32).astype(float) * 1024).astype(int) for i, v in rows}
    want = set()
    for q in range(0, 230, 50):
        best = sorted((-int(ints[q] @ v), i) for i, v in ints.items() if i != q)[:10]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert got == want
    assert search.top_inner_products(table.where("vec_id < 0"), table.vec_id == 0).count() == 0


def test_personal_data_spans(spark, empty):
    rows = [(1, None, "", 0), (2, "", "", 0), (3, "Ä mail ann@example.com, ann@example.com or +1 (555) 010-2377", "", 0),
            (4, "from 10.20.30.40 not 1.2.3.999", "", 0), (5, "card 4111 1111 1111 1111 not 4111 1111 1111 1112", "", 0),
            (6, "call us at 555-123-4567 today", "", 0), (7, "in 2023-10-11 we had 12000 visits", "", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: [(s.kind, s.start, s.end, s.certain) for s in r.spans] for r in personal.find_personal_data(docs).collect()}
    assert got == {1: [], 2: [], 3: [("email", 7, 22, True), ("email", 24, 39, True), ("phone", 43, 60, True)],
                   4: [("ip", 5, 16, True)], 5: [("card", 5, 24, True)], 6: [("phone", 11, 23, False)], 7: []}
    masked = {r.doc_id: r.text for r in personal.mask_personal_data(docs).collect()}
    assert masked[1] is None and masked[3] == "Ä mail <email>, <email> or <phone>" and masked[7] == rows[6][1]
    assert personal.find_personal_data(empty).count() == 0


# Made-up rows that the model doesn't learn from; personal data stands in [kind ...].
UNSEEN = """
please dial [phone 555-882-1034] after six
Maria Gomez [phone (212) 555-0187]
our new number: [phone 0161 496 0735]
Kontakt: [phone 0221-4710998] oder Fax
dentist [phone 555.019.2288], plumber [phone 555.019.7731]
[phone 212-555-0187]
emergency line [phone 555 019 2288]!
for Ms Okafor try [phone 555-019-3390] or [phone 555-019-3391]
you may write to [email webmaster@intranet]
the fair ran 2019-06-11 to 2019-06-14
it has 12 400 000 inhabitants and 3 airports
isbn 978-1-86197-876-9
won 6-4, 3-6, 7-5
in the years 2001-2009
chapters 3.1.4 to 3.2.10
the bill of 2 310.50 is due on 03.11.2022
article 12-441-7 is out of stock
"""


@pytest.fixture(scope="module")
def shape_model():
    return personal.ShapeModel()


def test_personal_data_in_unseen_rows(shape_model):
    found = false = wanted = 0
    for line in UNSEEN.strip().splitlines():
        text, want = "", set()
        for piece in re.split(r"(\[\w+ [^\]]+\])", line):
            kind, _, value = piece[1:-1].partition(" ") if piece[:1] == "[" else ("", "", piece)
            want |= {(kind, len(text), len(text) + len(value))} if kind else set()
            text += value
        got = {s[:3] for s in personal.find_spans([text], shape_model)[0]}
        found, false, wanted = found + len(got & want), false + len(got - want), wanted + len(want)
    assert found >= 0.8 * wanted and false <= 0.1 * wanted


def test_most_likely_labels_match_all_labellings(shape_model):
    for text in ("call 555-019", "a@b.c 12", "10.0.0.7", "card 4111 1111"):
        features = personal._features(text)[1]
        own = np.array([sum(shape_model.weights[shape_model.number.get(f, 0)] for f in token) for token in features])
        score = lambda path: sum(own[range(len(path)), path]) + sum(shape_model.moves[path[:-1], path[1:]])
        best = max(itertools.product(range(len(personal.KINDS) + 1), repeat=len(features)), key=lambda path: score(np.array(path)))
        assert shape_model.label([features, features[:1]])[0].tolist() == list(best)


@pytest.mark.parametrize("between", ["\n", ", ", " and ", "; ring "])
def test_long_lists_of_numbers_are_read_whole(shape_model, between):
    numbers = [f"555-{i % 900 + 100}-{i % 9000 + 1000}" for i in range(3000)]
    text = between.join(numbers) + between + "+1 (555) 010-2377"
    spans = personal.find_spans([text], shape_model)[0]
    assert [text[start:end] for _, start, end, _ in spans] == [*numbers, "+1 (555) 010-2377"]


def test_columns_with_the_names_of_helpers_stay(spark):
    rows = [(1, prose(1, 60), "a", "b", "c", "d"), (2, prose(1, 60), "a", "b", "c", "d"), (3, prose(2, 60), None, "b", "c", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, __id string, __key string, home string, key string")
    assert sorted(near.drop_near_duplicates(docs).collect()) == [docs.collect()[0], docs.collect()[2]]


def test_leaks_are_found_whole(spark, docs, empty):
    items = [(i, prose(500 + i, 12 + 3 * i)) for i in range(20)] + [(90, None), (91, "too short")]
    table = leaks.split_items(spark.createDataFrame(items, "item_id int, text string"))
    rows = [(i, prose(900 + i, 40 * i) + " " + items[i][1].upper() + ". " + prose(950 + i, 70)) for i in range(20)]
    rows += [(100, items[3][1][:len(items[3][1]) // 2]), (101, items[4][1] + "\n" + items[5][1]), (102, None), (101, items[4][1] + "\n" + items[5][1])]
    leaked = spark.createDataFrame([(i, t, "", 0) for i, t in rows], DOCS)
    got = {(r.doc_id, r.item_id) for r in leaks.find_leaks(leaked, table).collect()}
    assert got == {(i, i) for i in range(20)} | {(101, 4), (101, 5)}
    assert leaks.find_leaks(docs, table).count() == 0 and leaks.find_leaks(empty, table).count() == 0
    assert leaks.find_leaks(leaked, table.limit(0)).count() == 0
    assert {r.doc_id for r in leaks.drop_leaked(leaked, table).collect()} == {100, 102}


def test_short_test_items_are_found_word_for_word(spark):
    items = [(1, "What is the capital of France?", "Paris"), (2, "Is Rome the capital of France?", "No"), (3, "日本の首都はどこですか", "東京"),
             (4, "2+2?", "4"), (5, "?", None), (6, "水の色", "青"), (7, "What is the capital of France", "Paris.")]
    table = spark.createDataFrame(items, "item_id int, question string, answer string")
    rows = [(1, "So: what is the capital of France? Paris, we said."), (2, "What is the capital? Paris of France"), (3, "問題。日本の首都はどこですか？東京です。"),
            (4, "What is the capital of"), (5, "France Paris"), (6, "これは水の色、青い"), (7, "What\u00a0is the\u2014capital of \u201cFrance\u201d\u2026 Paris")]
    docs = spark.createDataFrame(rows, "doc_id int, text string").coalesce(1)
    want = {(1, 1), (1, 7), (3, 3), (6, 6), (7, 1), (7, 7)}
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, table).collect()} == want
    assert {r.doc_id for r in leaks.drop_leaked(docs, table).collect()} == {2, 4, 5}
    assert {r.doc_id for r in leaks.find_leaks(docs, table.where("item_id = 6")).collect()} == {6}


def test_parts_of_a_large_benchmark_score_like_one_index(spark, monkeypatch):
    items = [(i, prose(500 + i % 25, 12 + 3 * (i % 25)), "answer " + prose(600 + i, 9)) for i in range(40)] + [(90, "too", "short"), (91, None, None)]
    table = spark.createDataFrame(items, "item_id int, question string, answer string")
    rows = [(i, prose(900 + i, 30) + " " + items[i][1] + " " + items[i][2][:len(items[i][2]) - 6 * (i % 3)]) for i in range(40)] + [(40, "far too short")]
    held = spark.createDataFrame(rows, "doc_id long, text string")
    whole = sorted(tuple(r) for r in leaks.find_leaks(held, table).collect())
    assert len({r[0] for r in whole}) >= 35 and (40, 90, 1.0, 1.0, 1.0) in whole
    monkeypatch.setattr(leaks, "ITEMS_PER_INDEX", 9)
    parts = sorted(tuple(r) for r in leaks.find_leaks(held, table).collect())
    assert [r[:2] for r in parts] == [r[:2] for r in whole]
    assert np.allclose([r[2:] for r in parts], [r[2:] for r in whole])


def test_wand_finds_all_items_above_the_threshold(spark):
    chance = random.Random(4)
    items = [(i, " ".join(chance.choices(WORDS, k=12)), " ".join(chance.choices(WORDS, k=6))) for i in range(300)]
    index, = leaks.item_indexes(spark.createDataFrame(items, "item_id int, question string, answer string"), "item_id")
    for _ in range(40):
        terms = sorted(chance.sample(range(len(index.terms)), 30))
        score = Counter()
        for t in terms:
            for i, x in zip(index.items[t], index.impacts[t]):
                score[i] += x
        want = {i for i, s in score.items() if s >= 0.4}
        assert {i for i, _ in index.retrieve(terms, 0.4)} == want
        possible = leaks.possible(index, np.zeros(len(terms), int), np.array(terms), 1, 0.4)
        assert not want or possible.tolist() == [0]


def test_shards_are_even_and_keep_copies_together(spark, docs, texts, empty):
    rows = shards.balanced_shards(docs, 4).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in texts)
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        homes[r.text_crc32].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and all(len(h) == 1 for h in homes.values())
    assert shards.balanced_shards(empty).count() == 0


def test_cut_has_the_least_largest_sum():
    from itertools import combinations
    chance = random.Random(2)
    for _ in range(60):
        weights = [chance.randint(0, 9) for _ in range(chance.randint(1, 9))]
        most = lambda cuts: max(sum(weights[a:b]) for a, b in zip([0, *cuts], [*cuts, len(weights)]))
        best = min(most(c) for c in combinations([i for i in range(len(weights) + 1) for _ in range(2)], 2) if c[0] <= c[1])
        assert most(shards.cut(weights, 3)) == best


def test_quality_is_learned_from_good_texts(spark, empty):
    junk = [lambda t: t.upper() + "!!", lambda t: " | ".join(t.split()), lambda t: (t.split()[0] + " ") * 50]
    rows = [(i, prose(i, 80) if i % 4 else junk[i // 4 % 3](prose(i, 80))) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in [*rows, (1000, None), (1001, "")]], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)] + [(5, None), (5, 1)], "doc_id long, quality int")
    scored = quality.score_quality(docs, labels)
    assert scored.columns == [*docs.columns, "quality_score"]
    got = {r.doc_id: r.quality_score for r in scored.collect()}
    right = [(got[i] >= 0.3) == (i % 4 > 0) for i in range(300, 600)]
    assert len(got) == 602 and sum(right) >= 0.95 * len(right) and 0 <= got[1000] <= 1
    assert {r.quality_score for r in quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert quality.score_quality(empty, labels).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style><script>var a="<p>no</p>";</script></head><body>
<div class="top-menu"><a href="/">Home</a></div><div class="x1">{joke}</div><div class="story"><h1>{title} &amp; more</h1><p>First {title},
 in <b>two</b> lines.<p>Second&nbsp;part<span class="ad"> buy</span> <i>here</i><ul><li>{title} one<li>two</ul></div>
<div id="comments"><p>So true</p></div><form>Name <input></form><footer>end</footer></body></html>"""


def test_main_text_of_pages(spark):
    rows = [(i, f"http://site.example/{i}", PAGE.format(title=f"Story {i}", joke=f"Tip of the day {i % 2}")) for i in range(40)]
    rows += [(100, None, None), (101, "http://b.example", ""), (102, "c", "plain &lt;b&gt; text"), (103, "http://d.example/", "<nav>only</nav>")]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(40):
        assert got[i] == f"Story {i} & more\n\nFirst Story {i}, in two lines.\n\nSecond part here\n\nStory {i} one\n\ntwo"
    assert [got[i] for i in range(100, 104)] == ["", "", "plain <b> text", ""]


def _texts(spark, bodies):
    """Main texts of pages of one site, each given by the inner part of its body."""
    rows = [(i, f"http://site.example/{i}", f"<html><body>{b}</body></html>") for i, b in enumerate(bodies)]
    found = pages.main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


@pytest.mark.parametrize("tag", ["article", "div"])
def test_copied_articles_and_shared_subheadings_stay(spark, tag):
    # three quarters of the pages carry one article under different menus and adverts
    story = lambda i: f"<h2>Ingredients</h2><p>{prose(i, 30)}</p><h2>Method</h2><p>{prose(1000 + i, 30)}</p>"
    whole = lambda i: "\n\n".join(["Ingredients", prose(i, 30), "Method", prose(1000 + i, 30)])
    taken = [i if i % 4 == 0 else 1 for i in range(120)]
    got = _texts(spark, [f"<div class='x{i % 7}'>Go to page {i % 7}</div><div class='tip'><p>Tip {i % 2}</p></div><{tag}>{story(n)}"
                         f"<div class='tools'><p>Print this page</p></div></{tag}><p>All rights reserved</p>" for i, n in enumerate(taken)])
    assert got == [whole(n) for n in taken]


def test_names_in_the_markup_never_remove_the_article(spark):
    text = prose(5, 60)
    story = f"<h1>Title</h1><p>{text}</p>"
    bodies = [f"<article class='post has-sidebar'>{story}</article>", f"<div class='content with-sidebar'>{story}<div class='sidebar'>Links</div></div>",
              f"<div id='search-results'>{story}</div><div class='ad'>Buy</div>", f"<form id='page'><div class='menu-page'>{story}</div></form>",
              f"<div class='story'>{story}</div>" + "<article class='card'><p>Another story</p></article>" * 4,
              f"<article>{story}</article><div id='comments'><p>{prose(6, 90)}</p><p>{prose(7, 90)}</p></div>"]
    assert _texts(spark, bodies) == [f"Title\n\n{text}"] * len(bodies)


def test_a_short_article_isnt_lost_to_what_stands_beside_it(spark):
    comments = f"<div><p>{prose(8, 150)}</p><p>{prose(9, 150)}</p></div>"
    bodies = [f"<article><h1>Title</h1><p>Short story.</p></article>{comments}", f"<article><p>Short story.</p></article>{comments}",
              '<article><p>Rain came.</p><p class="alert">The storm alert ends at noon.</p><p class="ad">Buy boots</p></article>',
              '<div><p>Rain <span class="promo">came down</span> all <b class="ad">buy</b> night.</p></div>']
    assert _texts(spark, bodies) == ["Title\n\nShort story.", "Short story.", "Rain came.\n\nThe storm alert ends at noon.", "Rain came down all night."]


def test_main_text_of_odd_tables(spark):
    kind = "page_id long, url string, html string, low string, text int, host string"  # the last three clash
    assert pages.main_text(spark.createDataFrame([], kind)).count() == 0
    rows = [(1, "http://a.example", "<p>one</p>", "x", 1, "y")] * 2 + [(None, None, None, None, None, None)]
    found = pages.main_text(spark.createDataFrame(rows, kind))
    assert sorted(map(str, found.collect())) == sorted(map(str, spark.createDataFrame(
        [(1, "http://a.example", "one")] * 2 + [(None, None, "")], "page_id long, url string, text string").collect()))
