from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from branchlytics.operators.recommend import recommend
from branchlytics.plans import library
from compare import duckdb_rows


def lists(found, user, item):
    out = defaultdict(list)
    for row in found.orderBy(user, "place").collect():
        assert row.place == len(out[row[user]]) + 1
        out[row[user]].append(row[item])
    return dict(out)


def test_books_of_the_same_readers_come_first(spark):
    rows = [(1, 10), (1, 11), (2, 10), (2, 11), (2, 12), (3, 10), (3, 12), (4, 20), (4, 21), (5, 20), (5, 20), (6, 30), (None, 10), (7, None)]
    got = lists(recommend(spark.createDataFrame(rows, "reader int, book int"), "reader", "book", k=3), "reader", "book")
    assert got[1] == [12, 20, 21]  # then the most held ones, ties by number
    assert got[5] == [21, 10, 11]
    assert got[6] == [10, 11, 12]  # shares no book with anyone
    assert set(got) == {1, 2, 3, 4, 5, 6}


def test_all_that_is_left_if_fewer(spark):
    rows = [(1, b) for b in range(30)] + [(2, 0), (2, 30)]
    got = lists(recommend(spark.createDataFrame(rows, "reader int, book int"), "reader", "book"), "reader", "book")
    assert got[1] == [30] and len(got[2]) == 10 and not {0, 30} & set(got[2])
    assert recommend(spark.createDataFrame([], "reader int, book int"), "reader", "book").isEmpty()


def test_groups_without_common_books_stay_apart(spark):
    held = spark.range(1200).select((F.col("id") % 90).alias("reader"), (F.xxhash64("id") % 25 + F.col("id") % 3 * 1000).alias("book"))
    got = lists(recommend(held, "reader", "book"), "reader", "book")
    own = [abs(book - reader % 3 * 1000) < 30 for reader, books in got.items() for book in books]
    assert len(got) == 90 and len(own) == 900 and sum(own) >= 810


@pytest.mark.parametrize("table", ["small", "odd"])
def test_recommended_books_against_the_most_borrowed(spark, sf_small, odd_dir, table):
    folder = sf_small if table == "small" else odd_dir
    rows = library.member_book_recommendations(spark, folder).collect()
    lent = duckdb_rows("SELECT DISTINCT member_id, book_id, loan_at < TIMESTAMP '2026-09-01' FROM loans JOIN copies USING (copy_id)", folder)[1]
    before, after = defaultdict(set), {(m, b) for m, b, early in lent if not early}
    for member, book, early in lent:
        if early:
            before[member].add(book)
    borrowers = Counter(b for books in before.values() for b in books)
    order = sorted(borrowers, key=lambda b: (-borrowers[b], b))
    got = defaultdict(dict)
    for r in rows:
        got[r.member_id][r.book_rank] = r.book_id
        assert r.borrowed_later == ((r.member_id, r.book_id) in after)
    assert got.keys() == before.keys() and len(rows) == sum(map(len, got.values()))
    plain = 0
    for member, books in before.items():
        new = [b for b in order if b not in books][:10]
        assert sorted(got[member]) == list(range(1, len(new) + 1))
        assert len(set(got[member].values())) == len(new) and not books & set(got[member].values())
        plain += sum((member, b) in after for b in new)
    assert sum(r.borrowed_later for r in rows) >= 0.6 * plain
