"""Small library tables built by the tests, with the patterns the reports look for."""

import datetime as dt
import os
from decimal import Decimal

from branchlytics.plans import library
from branchlytics.sources.tables import SCHEMAS


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_most_active_branch_on_a_patterned_membership(spark, tmp_path):
    # 720 members over 8 branches; every 13th member is inactive
    members = [(g, f"M{g:05d}", (g - 1) % 8 + 1, f"member {g}", None, dt.date(2025, 1, 1),
                g % 13 != 0) for g in range(1, 721)]
    folder = str(tmp_path)
    _write(spark, folder, "members", members)
    rows = [tuple(r) for r in library.most_active_branch(spark, folder).collect()]
    assert rows == [(8, 90, 84, Decimal("93.33"))]


def test_top_books_keeps_ties_at_the_cut(spark, tmp_path):
    folder = str(tmp_path)
    books = [(b, f"Book {b}", f"isbn{b}", 2000, "umum", "id", True) for b in range(1, 9)]
    copies = [(b, f"C{b}", b, 1, "R1", dt.date(2024, 1, 1), "tersedia") for b in range(1, 9)]
    # loans per book: 5, 4, 4, 3, 2, 1, 1 and one before the window for book 8
    counts = {1: 5, 2: 4, 3: 4, 4: 3, 5: 2, 6: 1, 7: 1}
    loans, lid = [], 1
    for book, n in counts.items():
        for _ in range(n):
            loans.append((lid, dt.datetime(2026, 1, 1), book, 1, 1, None, "dipinjam"))
            lid += 1
    loans.append((lid, dt.datetime(2025, 9, 30, 23, 59, 59), 8, 1, 1, None, "dipinjam"))
    loans.append((lid + 1, dt.datetime(2026, 1, 1), 999, 1, 1, None, "dipinjam"))  # unknown copy
    _write(spark, folder, "books", books)
    _write(spark, folder, "copies", copies)
    _write(spark, folder, "loans", loans)
    got = {r.book_id: r.borrowing_rank for r in library.top_books(spark, folder).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 3, 5: 4, 6: 5, 7: 5}
