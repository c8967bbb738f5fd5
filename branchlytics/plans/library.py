"""Library network reports: top books, branch activity, fines, trends and baskets.

A loan belongs to the book and branch of its copy; loans whose copy is unknown
drop out of every book or branch figure (an inner join to copies).  Each report
carries the DuckDB statement that states the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchlytics.functions.expressions import (
    PAYMENT_SUCCESS, month_start, pct, shift_months, sql_pct, sql_round_ratio,
    ts_literal)
from branchlytics.operators.baskets import basket_pairs
from branchlytics.operators.cohorts import cohort_retention
from branchlytics.operators.ranking import keep_best, top_dense_ranks, top_k_keys
from branchlytics.operators.recommend import recommend
from branchlytics.operators.trends import (
    fill_spine, month_bounds, month_spine, with_growth, with_trailing_mean)
from branchlytics.session import fresh_dir
from branchlytics.sources.sinks import read_table, replace_partitions, write_for_lookups
from branchlytics.sources.tables import SCHEMAS, load

AS_OF = "2026-10-01 00:00:00"
LOAN_DAYS = 14
LATE_FEE_PER_DAY = "1.75"


def loans_on_copies(spark: SparkSession, data_dir: str, *loan_cols: str) -> DataFrame:
    """Loans joined to their copy's book and branch; unknown copies drop out."""
    cols = list(dict.fromkeys(["copy_id", *loan_cols]))
    loans = load(spark, data_dir, "loans").select(*cols)
    copies = load(spark, data_dir, "copies").select("copy_id", "book_id", "branch_id")
    return loans.join(copies, "copy_id")


def per_copy(spark: SparkSession, data_dir: str, keys: list, measures: list,
             where=None, loans: DataFrame | None = None) -> DataFrame:
    """Aggregate loans per copy (and ``keys``), then attach the copy's book and branch.

    Loans far outnumber copies, so aggregating before the join means the join
    and everything after it see at most one row per copy and key instead of
    one per loan, whichever join strategy Spark picks for the copies table.
    Loans whose copy is unknown drop out at the join.
    """
    loans = loans if loans is not None else load(spark, data_dir, "loans")
    if where is not None:
        loans = loans.where(where)
    agg = loans.groupBy("copy_id", *keys).agg(*measures)
    copies = load(spark, data_dir, "copies").select("copy_id", "book_id", "branch_id")
    return agg.join(copies, "copy_id")


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "books").select("book_id", "title")


def top_borrowers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` members with the most loans, ties by smaller member_id (<= k rows)."""
    loans = load(spark, data_dir, "loans").select("member_id")
    counts = loans.groupBy("member_id").agg(F.count(F.lit(1)).alias("_loans"))
    return top_k_keys(counts, "member_id", ["_loans"], k)


# Shared SQL pieces.
LOANS_ON_COPIES_CTE = """lc AS (
  SELECT l.*, c.book_id, c.branch_id, CAST(date_trunc('month', l.loan_at) AS DATE) AS month
  FROM loans l JOIN copies c ON c.copy_id = l.copy_id
)"""
TOP_MEMBERS_CTE = """top_members AS (
  SELECT member_id FROM loans GROUP BY member_id ORDER BY count(*) DESC, member_id LIMIT 10
)"""
BRANCH_MONTH_SPINE_CTE = LOANS_ON_COPIES_CTE + """,
bounds AS (SELECT min(month) AS lo, max(month) AS hi FROM lc),
months AS (
  SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                     INTERVAL 1 MONTH)) AS DATE) AS month
  FROM bounds WHERE lo IS NOT NULL
),
spine AS (SELECT b.branch_id, m.month FROM (SELECT DISTINCT branch_id FROM copies) b CROSS JOIN months m),
branch_months AS (
  SELECT s.branch_id, s.month, coalesce(n.loan_count, 0) AS loan_count
  FROM spine s LEFT JOIN (SELECT branch_id, month, count(*) AS loan_count FROM lc GROUP BY 1, 2) n
    USING (branch_id, month)
)"""


# 1 -------------------------------------------------------------------------
def top_books(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
              months: int = 12, k: int = 5) -> DataFrame:
    """Books in the top ``k`` dense ranks by loans since ``as_of`` minus ``months``.

    The window has a lower bound only: loans dated after ``as_of`` still count.
    """
    since = ts_literal(shift_months(as_of, -months))
    copies = per_copy(spark, data_dir, [], [F.count(F.lit(1)).alias("_n")],
                      where=F.col("loan_at") >= since)
    counts = copies.groupBy("book_id").agg(F.sum("_n").cast("bigint").alias("total_borrowings"))
    ranked = top_dense_ranks(counts, ["total_borrowings"], k, "borrowing_rank")
    return (ranked.join(_titles(spark, data_dir), "book_id", "left")
            .select("book_id", "title", "total_borrowings", "borrowing_rank")
            .orderBy("borrowing_rank", "title", "book_id"))


TOP_BOOKS_SQL = f"""WITH {LOANS_ON_COPIES_CTE},
counts AS (SELECT book_id, count(*) AS total_borrowings FROM lc
           WHERE loan_at >= TIMESTAMP '{shift_months(AS_OF, -12)}' GROUP BY book_id),
ranked AS (SELECT *, dense_rank() OVER (ORDER BY total_borrowings DESC) AS borrowing_rank FROM counts)
SELECT r.book_id, b.title, r.total_borrowings, CAST(r.borrowing_rank AS INTEGER) AS borrowing_rank
FROM ranked r LEFT JOIN books b ON b.book_id = r.book_id WHERE r.borrowing_rank <= 5
ORDER BY borrowing_rank, title"""


# 2 -------------------------------------------------------------------------
def most_active_branch(spark: SparkSession, data_dir: str, min_members: int = 50) -> DataFrame:
    """Branches with the highest rounded share of active members.

    One aggregate counts members and active members per branch in a single
    pass; branches need ``min_members`` members and one active member.
    """
    m = load(spark, data_dir, "members").select("branch_id", "active")
    per_branch = (m.groupBy("branch_id")
                  .agg(F.count(F.lit(1)).alias("total_members"),
                       F.count_if(F.col("active")).alias("active_members"))
                  .where((F.col("total_members") >= min_members)
                         & (F.col("active_members") >= 1))
                  .withColumn("active_percentage", pct("active_members", "total_members")))
    return keep_best(per_branch, ["active_percentage"]).orderBy("branch_id")


MOST_ACTIVE_BRANCH_SQL = f"""WITH b AS (
  SELECT branch_id, count(*) AS total_members, count(*) FILTER (WHERE active) AS active_members
  FROM members GROUP BY branch_id
), k AS (
  SELECT *, {sql_pct("active_members", "total_members")} AS active_percentage
  FROM b WHERE total_members >= 50 AND active_members >= 1
)
SELECT * FROM k WHERE active_percentage = (SELECT max(active_percentage) FROM k)
ORDER BY branch_id"""


# 3 -------------------------------------------------------------------------
def top_fine_book(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Book(s) with the most fine revenue once the top ``k`` members' loans are dropped.

    Only those members' loans leave; their books still compete.  Payments of
    any status count.  The top members are at most ``k`` rows, so the anti
    join broadcasts them.
    """
    top = F.broadcast(top_borrowers(spark, data_dir, k))
    loans = (load(spark, data_dir, "loans").select("loan_id", "copy_id", "member_id")
             .join(top, "member_id", "left_anti"))
    pay = load(spark, data_dir, "fine_payments").select("loan_id", "amount")
    per_copy_revenue = per_copy(spark, data_dir, [], [F.sum("amount").alias("_amount")],
                                loans=loans.join(pay, "loan_id"))
    revenue = (per_copy_revenue.groupBy("book_id")
               .agg(F.sum("_amount").cast("decimal(22,2)").alias("total_fine_revenue")))
    best = keep_best(revenue, ["total_fine_revenue"])
    return (best.join(_titles(spark, data_dir), "book_id", "left")
            .select("book_id", "title", "total_fine_revenue").orderBy("book_id"))


TOP_FINE_BOOK_SQL = f"""WITH {TOP_MEMBERS_CTE}, {LOANS_ON_COPIES_CTE},
rev AS (
  SELECT lc.book_id, sum(f.amount) AS total_fine_revenue
  FROM lc JOIN fine_payments f ON f.loan_id = lc.loan_id
  WHERE lc.member_id NOT IN (SELECT member_id FROM top_members)
  GROUP BY lc.book_id
)
SELECT r.book_id, b.title, r.total_fine_revenue FROM rev r LEFT JOIN books b USING (book_id)
WHERE r.total_fine_revenue = (SELECT max(total_fine_revenue) FROM rev) ORDER BY book_id"""


# 4 -------------------------------------------------------------------------
def top_book_small_branches(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Book(s) with the highest sum of loan ids on copies outside the top ``k`` branches.

    The measure is the sum of loan ids, not a count of loans, and it is kept
    that way on purpose so figures stay comparable with earlier runs of this
    report; a book held by a top branch still competes through its other copies.
    """
    id_sum = F.sum(F.col("loan_id").cast("decimal(38,0)")).alias("_id_sum")
    sums = (load(spark, data_dir, "loans").groupBy("copy_id").agg(id_sum))
    copies = load(spark, data_dir, "copies").select("copy_id", "book_id", "branch_id")
    by_branch = (sums.join(copies, "copy_id").groupBy("branch_id")
                 .agg(F.sum("_id_sum").alias("_id_sum")))
    top = F.broadcast(top_k_keys(by_branch, "branch_id", ["_id_sum"], k))
    outside = copies.join(top, "branch_id", "left_anti")
    per_book = (outside.join(sums, "copy_id", "left").groupBy("book_id")
                .agg(F.coalesce(F.sum("_id_sum"), F.lit(0)).cast("decimal(38,0)")
                     .alias("total_borrowings")))
    best = keep_best(per_book, ["total_borrowings"])
    return (best.join(_titles(spark, data_dir), "book_id", "left")
            .select("book_id", "title", "total_borrowings").orderBy("book_id"))


TOP_BOOK_SMALL_BRANCHES_SQL = f"""WITH {LOANS_ON_COPIES_CTE},
branch_sums AS (SELECT branch_id, sum(loan_id) AS s FROM lc GROUP BY branch_id),
top_branches AS (SELECT branch_id FROM branch_sums ORDER BY s DESC, branch_id LIMIT 5),
outside AS (SELECT * FROM copies WHERE branch_id NOT IN (SELECT branch_id FROM top_branches)),
per_book AS (
  SELECT o.book_id, coalesce(sum(l.loan_id), 0) AS total_borrowings
  FROM outside o LEFT JOIN loans l ON l.copy_id = o.copy_id GROUP BY o.book_id
)
SELECT p.book_id, b.title, CAST(p.total_borrowings AS DECIMAL(38,0)) AS total_borrowings
FROM per_book p LEFT JOIN books b USING (book_id)
WHERE p.total_borrowings = (SELECT max(total_borrowings) FROM per_book) ORDER BY book_id"""


# Loan rules ------------------------------------------------------------------
def loan_due_status(spark: SparkSession, data_dir: str, days: int = LOAN_DAYS) -> DataFrame:
    """Due time (loan time plus ``days`` days) and lateness of each loan."""
    loans = load(spark, data_dir, "loans").select("loan_id", "loan_at", "returned_at")
    due = F.col("loan_at") + F.make_dt_interval(F.lit(days))
    return loans.select(
        "loan_id", due.alias("due_at"), "returned_at",
        F.when(F.col("returned_at").isNotNull(), F.col("returned_at") > due).alias("is_late"))


LOAN_DUE_STATUS_SQL = """
SELECT loan_id, loan_at + INTERVAL 14 DAY AS due_at, returned_at,
       CASE WHEN returned_at IS NOT NULL THEN returned_at > loan_at + INTERVAL 14 DAY END AS is_late
FROM loans"""


def late_fees(spark: SparkSession, data_dir: str, days: int = LOAN_DAYS,
              rate: str = LATE_FEE_PER_DAY) -> DataFrame:
    """Fee of each loan returned on a later date than its due date.

    Due date = loan date + ``days``; fee = days late * ``rate``, exact in
    decimal; payable the day after the return.
    """
    loans = load(spark, data_dir, "loans").select("loan_id", "member_id", "loan_at",
                                                  "returned_at")
    due = F.date_add(F.to_date("loan_at"), days)
    back = F.to_date("returned_at")
    late = loans.where(F.col("returned_at").isNotNull() & (back > due))
    days_late = F.datediff(back, due)
    return late.select(
        "loan_id", "member_id", days_late.cast("int").alias("days_late"),
        (days_late.cast("decimal(10,0)") * F.lit(rate).cast("decimal(6,2)"))
        .cast("decimal(12,2)").alias("fee"),
        F.date_add(back, 1).alias("fee_due_date"))


LATE_FEES_SQL = """
SELECT loan_id, member_id,
       CAST(date_diff('day', CAST(loan_at AS DATE) + 14, CAST(returned_at AS DATE)) AS INTEGER) AS days_late,
       CAST(date_diff('day', CAST(loan_at AS DATE) + 14, CAST(returned_at AS DATE)) * 1.75 AS DECIMAL(12,2)) AS fee,
       CAST(returned_at AS DATE) + 1 AS fee_due_date
FROM loans
WHERE returned_at IS NOT NULL AND CAST(returned_at AS DATE) > CAST(loan_at AS DATE) + 14"""


# Gap-filled branch months ---------------------------------------------------------
def branch_month_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per branch and month, every gap month filled with 0.

    Branches come from copies; months run from the first to the last month of
    loans with a known copy.
    """
    loans = load(spark, data_dir, "loans").withColumn("month", month_start("loan_at"))
    counts = (per_copy(spark, data_dir, ["month"], [F.count(F.lit(1)).alias("_n")], loans=loans)
              .groupBy("branch_id", "month")
              .agg(F.sum("_n").cast("bigint").alias("loan_count")))
    spine = month_spine(load(spark, data_dir, "copies"), "branch_id",
                        month_bounds(counts, "month"))
    return (fill_spine(spine, counts, ["branch_id", "month"], {"loan_count": "bigint"})
            .orderBy("branch_id", "month"))


BRANCH_MONTH_LOANS_SQL = f"""WITH {BRANCH_MONTH_SPINE_CTE}
SELECT branch_id, month, loan_count FROM branch_months ORDER BY branch_id, month"""


def branch_loan_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month loan growth per branch on the gap-filled spine."""
    base = branch_month_loans(spark, data_dir)
    return (with_growth(base, "branch_id", "month", "loan_count", "prev_count", "growth_pct")
            .select("branch_id", "month", "loan_count", "prev_count", "growth_pct"))


BRANCH_LOAN_GROWTH_SQL = f"""WITH {BRANCH_MONTH_SPINE_CTE},
g AS (SELECT *, lag(loan_count) OVER (PARTITION BY branch_id ORDER BY month) AS prev_count
      FROM branch_months)
SELECT branch_id, month, loan_count, prev_count,
       {sql_round_ratio("(loan_count - prev_count) * 100", "prev_count")} AS growth_pct
FROM g ORDER BY branch_id, month"""


def branch_loan_moving_average(spark: SparkSession, data_dir: str,
                               periods: int = 3) -> DataFrame:
    """Trailing mean of monthly loans per branch over ``periods`` spine months."""
    base = branch_month_loans(spark, data_dir)
    return with_trailing_mean(base, "branch_id", "month", "loan_count", periods,
                              "moving_avg")


BRANCH_LOAN_MOVING_AVERAGE_SQL = f"""WITH {BRANCH_MONTH_SPINE_CTE},
w AS (SELECT *, sum(loan_count) OVER win AS s, count(*) OVER win AS n FROM branch_months
      WINDOW win AS (PARTITION BY branch_id ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT branch_id, month, loan_count, {sql_round_ratio("s", "n")} AS moving_avg
FROM w ORDER BY branch_id, month"""


def branch_month_report(spark: SparkSession, data_dir: str, days: int = LOAN_DAYS) -> DataFrame:
    """Monthly branch report: loans, distinct borrowers, late returns, paid fines.

    Paid fines are summed per loan before joining, so a loan contributes once
    whatever number of payment rows it has.  Loans are then reduced to one row
    per (copy, month, member) before the copies join; distinct borrowers are
    counted from those rows.
    """
    loans = (load(spark, data_dir, "loans")
             .select("loan_id", "copy_id", "loan_at", "member_id", "returned_at")
             .withColumn("month", month_start("loan_at")))
    paid = (load(spark, data_dir, "fine_payments").select("loan_id", "amount", "status")
            .where(F.col("status") == PAYMENT_SUCCESS)
            .groupBy("loan_id").agg(F.sum("amount").alias("_paid")))
    late = F.col("returned_at") > F.col("loan_at") + F.make_dt_interval(F.lit(days))
    cells = per_copy(spark, data_dir, ["month", "member_id"],
                     [F.count(F.lit(1)).alias("_n"), F.count_if(late).alias("_late"),
                      F.sum("_paid").alias("_paid")],
                     loans=loans.join(paid, "loan_id", "left"))
    facts = (cells.groupBy("branch_id", "month")
             .agg(F.sum("_n").cast("bigint").alias("loan_count"),
                  F.count_distinct("member_id").alias("borrowers"),
                  F.sum("_late").cast("bigint").alias("late_returns"),
                  F.sum("_paid").alias("fines_paid")))
    spine = month_spine(load(spark, data_dir, "copies"), "branch_id",
                        month_bounds(facts, "month"))
    return (fill_spine(spine, facts, ["branch_id", "month"],
                       {"loan_count": "bigint", "borrowers": "bigint",
                        "late_returns": "bigint", "fines_paid": "decimal(22,2)"})
            .select("branch_id", "month", "loan_count", "borrowers", "late_returns",
                    "fines_paid")
            .orderBy("branch_id", "month"))


BRANCH_MONTH_REPORT_SQL = f"""WITH {BRANCH_MONTH_SPINE_CTE},
paid AS (SELECT loan_id, sum(amount) AS amt FROM fine_payments WHERE status = 'berhasil' GROUP BY 1),
agg AS (
  SELECT branch_id, month, count(*) AS loan_count, count(DISTINCT member_id) AS borrowers,
         count(*) FILTER (WHERE returned_at > loan_at + INTERVAL 14 DAY) AS late_returns,
         sum(paid.amt) AS fines_paid
  FROM lc LEFT JOIN paid USING (loan_id) GROUP BY 1, 2
)
SELECT s.branch_id, s.month, coalesce(a.loan_count, 0) AS loan_count,
       coalesce(a.borrowers, 0) AS borrowers, coalesce(a.late_returns, 0) AS late_returns,
       CAST(coalesce(a.fines_paid, 0) AS DECIMAL(22,2)) AS fines_paid
FROM branch_months s LEFT JOIN agg a USING (branch_id, month) ORDER BY 1, 2"""


# Cohorts -------------------------------------------------------------------------
def member_cohort_retention(spark: SparkSession, data_dir: str, horizon: int = 3) -> DataFrame:
    """Share of each member sign-up cohort borrowing in months 1..horizon after joining."""
    members = load(spark, data_dir, "members").select("member_id", "signup_date")
    loans = load(spark, data_dir, "loans").select("member_id", "loan_at")
    return (cohort_retention(members, "member_id", "signup_date", loans, "member_id",
                             "loan_at", horizon).orderBy("cohort_month"))


def retention_sql(actor_table: str, actor: str, joined: str, events: str, ts: str,
                  prefix: str = "") -> str:
    """DuckDB CTEs and select stating cohort retention in months 1 to 3."""
    pcts = ",\n       ".join(
        f"{sql_pct(f'coalesce(r.r{k}, 0)', 's.cohort_size')} AS retention_m{k}_pct"
        for k in (1, 2, 3))
    return f"""{prefix}m AS (SELECT {actor}, CAST(date_trunc('month', {joined}) AS DATE) AS cohort_month
      FROM {actor_table}),
a AS (SELECT DISTINCT {actor}, CAST(date_trunc('month', {ts}) AS DATE) AS am FROM {events}),
o AS (SELECT m.cohort_month, m.{actor},
             (year(a.am) * 12 + month(a.am)) - (year(m.cohort_month) * 12 + month(m.cohort_month)) AS k
      FROM a JOIN m USING ({actor})),
r AS (SELECT cohort_month, count(DISTINCT {actor}) FILTER (WHERE k = 1) AS r1,
             count(DISTINCT {actor}) FILTER (WHERE k = 2) AS r2,
             count(DISTINCT {actor}) FILTER (WHERE k = 3) AS r3 FROM o GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM m GROUP BY 1)
SELECT s.cohort_month, s.cohort_size, coalesce(r.r1, 0) AS retained_m1,
       coalesce(r.r2, 0) AS retained_m2, coalesce(r.r3, 0) AS retained_m3,
       {pcts}
FROM s LEFT JOIN r USING (cohort_month) ORDER BY 1"""


MEMBER_COHORT_RETENTION_SQL = "WITH " + retention_sql(
    "members", "member_id", "signup_date", "loans", "loan_at")


# Exclusion analyses ---------------------------------------------------------------
def books_never_borrowed_by_top_members(spark: SparkSession, data_dir: str,
                                        members: int = 10, k: int = 5) -> DataFrame:
    """Books with the most paid fine revenue that no top member ever borrowed.

    A book leaves when any loan of a top member is on any of its copies; the
    remaining books are ranked by successful fine payments on their loans.
    """
    top = F.broadcast(top_borrowers(spark, data_dir, members))
    loans = load(spark, data_dir, "loans").select("loan_id", "copy_id", "member_id")
    touched = (per_copy(spark, data_dir, [], [F.count(F.lit(1)).alias("_n")],
                        loans=loans.join(top, "member_id", "left_semi"))
               .select("book_id").distinct())
    paid = (load(spark, data_dir, "fine_payments").select("loan_id", "amount", "status")
            .where(F.col("status") == PAYMENT_SUCCESS).drop("status"))
    revenue = (per_copy(spark, data_dir, [], [F.sum("amount").alias("_amount")],
                        loans=loans.join(paid, "loan_id"))
               .join(touched, "book_id", "left_anti").groupBy("book_id")
               .agg(F.sum("_amount").cast("decimal(22,2)").alias("fine_revenue")))
    ranked = top_dense_ranks(revenue, ["fine_revenue"], k, "fine_rank")
    return (ranked.join(_titles(spark, data_dir), "book_id", "left")
            .select("book_id", "title", "fine_revenue", "fine_rank")
            .orderBy("fine_rank", "book_id"))


BOOKS_NEVER_BORROWED_BY_TOP_MEMBERS_SQL = f"""WITH {TOP_MEMBERS_CTE}, {LOANS_ON_COPIES_CTE},
excluded AS (SELECT DISTINCT book_id FROM lc WHERE member_id IN (SELECT member_id FROM top_members)),
rev AS (
  SELECT lc.book_id, sum(f.amount) AS fine_revenue
  FROM lc JOIN fine_payments f ON f.loan_id = lc.loan_id
  WHERE f.status = 'berhasil' AND lc.book_id NOT IN (SELECT book_id FROM excluded)
  GROUP BY 1
),
ranked AS (SELECT *, dense_rank() OVER (ORDER BY fine_revenue DESC) AS fine_rank FROM rev)
SELECT r.book_id, b.title, CAST(r.fine_revenue AS DECIMAL(22,2)) AS fine_revenue,
       CAST(r.fine_rank AS INTEGER) AS fine_rank
FROM ranked r LEFT JOIN books b USING (book_id) WHERE fine_rank <= 5 ORDER BY fine_rank, book_id"""


def books_only_outside_top_branches(spark: SparkSession, data_dir: str,
                                    branches: int = 5, k: int = 5) -> DataFrame:
    """Most borrowed books that have copies, none of them in the busiest branches."""
    loans = per_copy(spark, data_dir, [], [F.count(F.lit(1)).alias("_n")])
    by_branch = loans.groupBy("branch_id").agg(F.sum("_n").alias("_loans"))
    top = F.broadcast(top_k_keys(by_branch, "branch_id", ["_loans"], branches))
    copies = load(spark, data_dir, "copies").select("book_id", "branch_id")
    at_top = copies.join(top, "branch_id", "left_semi").select("book_id")
    qualifying = copies.select("book_id").distinct().join(at_top, "book_id", "left_anti")
    counts = (loans.join(qualifying, "book_id", "left_semi").groupBy("book_id")
              .agg(F.sum("_n").cast("bigint").alias("total_borrowings")))
    ranked = top_dense_ranks(counts, ["total_borrowings"], k, "borrowing_rank")
    return (ranked.join(_titles(spark, data_dir), "book_id", "left")
            .select("book_id", "title", "total_borrowings", "borrowing_rank")
            .orderBy("borrowing_rank", "book_id"))


BOOKS_ONLY_OUTSIDE_TOP_BRANCHES_SQL = f"""WITH {LOANS_ON_COPIES_CTE},
bc AS (SELECT branch_id, count(*) AS n FROM lc GROUP BY 1),
top_branches AS (SELECT branch_id FROM bc ORDER BY n DESC, branch_id LIMIT 5),
qual AS (SELECT book_id FROM copies GROUP BY book_id
         HAVING count(*) FILTER (WHERE branch_id IN (SELECT branch_id FROM top_branches)) = 0),
cnt AS (SELECT book_id, count(*) AS total_borrowings FROM lc
        WHERE book_id IN (SELECT book_id FROM qual) GROUP BY 1),
ranked AS (SELECT *, dense_rank() OVER (ORDER BY total_borrowings DESC) AS borrowing_rank FROM cnt)
SELECT r.book_id, b.title, r.total_borrowings, CAST(r.borrowing_rank AS INTEGER) AS borrowing_rank
FROM ranked r LEFT JOIN books b USING (book_id) WHERE borrowing_rank <= 5
ORDER BY borrowing_rank, book_id"""


def branch_distinct_borrower_ranking(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Branches ranked by distinct members who borrowed their copies."""
    pairs = per_copy(spark, data_dir, ["member_id"], [F.count(F.lit(1)).alias("_n")])
    counts = (pairs.groupBy("branch_id")
              .agg(F.count_distinct("member_id").alias("distinct_members")))
    return (top_dense_ranks(counts, ["distinct_members"], k, "borrower_rank")
            .orderBy("borrower_rank", "branch_id"))


BRANCH_DISTINCT_BORROWER_RANKING_SQL = f"""WITH {LOANS_ON_COPIES_CTE},
c AS (SELECT branch_id, count(DISTINCT member_id) AS distinct_members FROM lc GROUP BY 1),
r AS (SELECT *, dense_rank() OVER (ORDER BY distinct_members DESC) AS borrower_rank FROM c)
SELECT branch_id, distinct_members, CAST(borrower_rank AS INTEGER) AS borrower_rank
FROM r WHERE borrower_rank <= 5 ORDER BY borrower_rank, branch_id"""


# Baskets and copy condition ---------------------------------------------------------
def book_pairs_borrowed_together(spark: SparkSession, data_dir: str,
                                 min_count: int = 3) -> DataFrame:
    """Book pairs borrowed in the same visit (member and calendar day)."""
    loans = (loans_on_copies(spark, data_dir, "member_id", "loan_at")
             .withColumn("visit_day", F.to_date("loan_at")))
    pairs = basket_pairs(loans, ["member_id", "visit_day"], "book_id", min_count)
    return (pairs.withColumnRenamed("item_a", "book_a").withColumnRenamed("item_b", "book_b")
            .orderBy(F.col("pair_count").desc(), "book_a", "book_b"))


BOOK_PAIRS_BORROWED_TOGETHER_SQL = """WITH v AS (
  SELECT DISTINCT l.member_id, CAST(l.loan_at AS DATE) AS d, c.book_id
  FROM loans l JOIN copies c ON c.copy_id = l.copy_id
),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT member_id, d FROM v)),
ni AS (SELECT book_id, count(*) AS cnt FROM v GROUP BY 1),
p AS (SELECT a.book_id AS book_a, b.book_id AS book_b, count(*) AS pair_count
      FROM v a JOIN v b ON a.member_id = b.member_id AND a.d = b.d AND a.book_id < b.book_id
      GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT p.book_a, p.book_b, p.pair_count, p.pair_count / n.n AS support,
       p.pair_count / na.cnt AS confidence_a_to_b, p.pair_count / nb.cnt AS confidence_b_to_a,
       p.pair_count * n.n / (na.cnt * nb.cnt) AS lift
FROM p JOIN ni na ON na.book_id = p.book_a JOIN ni nb ON nb.book_id = p.book_b CROSS JOIN n"""


UNUSABLE_COPY_STATUSES = ("rusak", "hilang", "perawatan")  # damaged, lost, in repair


def copy_condition_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of copies per branch that cannot be lent."""
    c = load(spark, data_dir, "copies").select("branch_id", "status")
    return (c.groupBy("branch_id")
            .agg(F.count(F.lit(1)).alias("total_copies"),
                 F.count_if(F.col("status").isin(*UNUSABLE_COPY_STATUSES))
                 .alias("unusable_copies"))
            .withColumn("unusable_pct", pct("unusable_copies", "total_copies"))
            .orderBy("branch_id"))


COPY_CONDITION_SHARE_SQL = f"""
SELECT branch_id, count(*) AS total_copies,
       count(*) FILTER (WHERE status IN ('rusak', 'hilang', 'perawatan')) AS unusable_copies,
       {sql_pct("count(*) FILTER (WHERE status IN ('rusak', 'hilang', 'perawatan'))", "count(*)")} AS unusable_pct
FROM copies GROUP BY branch_id ORDER BY branch_id"""


# Overdue loans ---------------------------------------------------------------------------
LOAN_OUT = "dipinjam"


def overdue_loans(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                  days: int = LOAN_DAYS) -> DataFrame:
    """Loans still out at ``as_of`` whose due time (loan time + ``days``) has passed.

    A loan is out when its status is exactly dipinjam and it has no return
    time.  days_overdue counts calendar days from the due date to the as-of
    date.  The branch is the copy's, NULL when the copy is unknown.
    """
    cutoff = ts_literal(as_of)
    due = F.col("loan_at") + F.make_dt_interval(F.lit(days))
    loans = (load(spark, data_dir, "loans")
             .select("loan_id", "member_id", "copy_id", "loan_at", "returned_at", "status")
             .where((F.col("status") == LOAN_OUT) & F.col("returned_at").isNull()
                    & (due < cutoff)))
    copies = load(spark, data_dir, "copies").select("copy_id", "branch_id")
    return (loans.join(copies, "copy_id", "left")
            .select("loan_id", "member_id", "branch_id", due.alias("due_at"),
                    F.datediff(F.to_date(cutoff), F.to_date(due)).alias("days_overdue"))
            .orderBy("loan_id"))


OVERDUE_LOANS_SQL = f"""
SELECT l.loan_id, l.member_id, c.branch_id, l.loan_at + INTERVAL 14 DAY AS due_at,
       CAST(date_diff('day', CAST(l.loan_at + INTERVAL 14 DAY AS DATE), DATE '{AS_OF[:10]}') AS INTEGER)
         AS days_overdue
FROM loans l LEFT JOIN copies c ON c.copy_id = l.copy_id
WHERE l.status = 'dipinjam' AND l.returned_at IS NULL
  AND l.loan_at + INTERVAL 14 DAY < TIMESTAMP '{AS_OF}'
ORDER BY l.loan_id"""


# Borrowers over any range of months --------------------------------------------------------
MONTH_BORROWERS = T.StructType([
    T.StructField("branch_id", T.IntegerType()), T.StructField("bucket", T.LongType()),
    T.StructField("members", T.BinaryType()), T.StructField("month", T.DateType())])


def store_month_borrowers(loans: DataFrame, path: str) -> None:
    """Store who borrowed at each branch in each month, as bitmaps of member ids.

    ``loans`` hold ``branch_id``, ``loan_at`` and ``member_id``.  A month is one partition,
    so months can be added or stored again one at a time.
    """
    members = (loans.where("member_id IS NOT NULL")
               .groupBy("branch_id", month_start("loan_at").alias("month"), F.bitmap_bucket_number("member_id").alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position("member_id")).alias("members")))
    replace_partitions(members, path, ["month"], ["branch_id", "bucket"])


def period_borrowers(stored_months: DataFrame) -> DataFrame:
    """Exact distinct borrowers of each branch for every range between two of its months.

    For each first month the bitmaps of the months after it are merged one by one; what
    a month adds to the merged bitmap are the members not seen in the range before.
    """
    starts = stored_months.select("branch_id", F.col("month").alias("first_month")).distinct()
    ranges = stored_months.join(starts, "branch_id").where("first_month <= month")
    months = Window.partitionBy("branch_id", "first_month", "bucket").orderBy("month")
    seen = F.bitmap_count(F.bitmap_or_agg("members").over(months.rowsBetween(Window.unboundedPreceding, 0)))
    added = (ranges.select("branch_id", "first_month", "bucket", "month", seen.alias("seen"))
             .withColumn("new", F.col("seen") - F.coalesce(F.lag("seen").over(months), F.lit(0)))
             .groupBy("branch_id", "first_month", F.col("month").alias("last_month")).agg(F.sum("new").alias("new")))
    so_far = Window.partitionBy("branch_id", "first_month").orderBy("last_month")
    return added.select("branch_id", "first_month", "last_month", F.sum("new").over(so_far).alias("borrowers"))


def branch_period_borrowers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct borrowers of each branch over any range of months, answered from stored monthly bitmaps."""
    path = f"{out_dir or fresh_dir(spark, 'borrowers')}/month_borrowers"
    store_month_borrowers(loans_on_copies(spark, data_dir, "loan_at", "member_id"), path)
    return period_borrowers(read_table(spark, path, MONTH_BORROWERS))


BRANCH_PERIOD_BORROWERS_SQL = """WITH l AS (SELECT branch_id, CAST(date_trunc('month', loan_at) AS DATE) AS month, member_id
           FROM loans JOIN copies USING (copy_id)),
m AS (SELECT DISTINCT branch_id, month FROM l)
SELECT a.branch_id, a.month AS first_month, b.month AS last_month, count(DISTINCT member_id) AS borrowers
FROM m a JOIN m b ON a.branch_id = b.branch_id AND a.month <= b.month
JOIN l ON l.branch_id = a.branch_id AND l.month BETWEEN a.month AND b.month GROUP BY 1, 2, 3"""


# Loans stored for lookups -------------------------------------------------------------------
LOOKUP_LOANS = T.StructType([*SCHEMAS["loans"], T.StructField("loan_day", T.DateType())])


def loan_lookup_table(spark: SparkSession, data_dir: str, out_dir: str | None = None, least_files: int = 64,
                      file_rows: int = 1_000_000) -> DataFrame:
    """Store the loans so that looking up one day, one member or one copy reads a small share of them.

    Use :func:`find_loans` on the ``loans`` folder under ``out_dir``.  Any reader that
    filters on ``member_id``, ``copy_id`` or the stored ``loan_day`` benefits as well.
    """
    path = f"{out_dir or fresh_dir(spark, 'loan-lookups')}/loans"
    # Parquet statistics are used for dates, but not for times without a zone
    loans = load(spark, data_dir, "loans").withColumn("loan_day", F.to_date("loan_at"))
    columns = {"loan_day": F.unix_date("loan_day"), "member_id": F.col("member_id"), "copy_id": F.col("copy_id")}
    write_for_lookups(loans, path, columns, ["member_id", "copy_id"], max(least_files, loans.count() // file_rows))
    return find_loans(spark, path)


def find_loans(spark: SparkSession, path: str, day: str | None = None, member_id: int | None = None,
               copy_id: int | None = None) -> DataFrame:
    """Loans in a lookup table, all or those of a day (``YYYY-MM-DD``), a member or a copy."""
    loans = read_table(spark, path, LOOKUP_LOANS)
    if day is not None:
        loans = loans.where(F.col("loan_day") == F.lit(day).cast("date"))
    for name, value in (("member_id", member_id), ("copy_id", copy_id)):
        if value is not None:
            loans = loans.where(F.col(name) == value)
    return loans.drop("loan_day")


LOAN_LOOKUP_TABLE_SQL = "SELECT * FROM loans"


# Recommendations ----------------------------------------------------------------------------
def member_book_recommendations(spark: SparkSession, data_dir: str, learn_until: str = "2026-09-01 00:00:00",
                                k: int = 10) -> DataFrame:
    """The ``k`` books each member is most likely to borrow next, by what other borrowers of the same books read.

    Learns from loans before ``learn_until``; later ones only tell whether the member did borrow the book.
    """
    loans, cut = loans_on_copies(spark, data_dir, "member_id", "loan_at"), ts_literal(learn_until)
    later = loans.where(F.col("loan_at") >= cut).select("member_id", "book_id", F.lit(True).alias("later")).distinct()
    return (recommend(loans.where(F.col("loan_at") < cut), "member_id", "book_id", k)
            .join(later, ["member_id", "book_id"], "left")
            .select("member_id", F.col("place").alias("book_rank"), "book_id", F.coalesce("later", F.lit(False)).alias("borrowed_later")))
