"""University jobs: grades, intake pass rates and missing prerequisites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from branchlytics.functions.expressions import round_ratio, sql_round_ratio
from branchlytics.operators import transforms
from branchlytics.sources.tables import load

PASS_MARK = 60


def letter_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter grade of every course taken; courses without a score yet have none."""
    scores = load(spark, data_dir, "course_scores")
    return transforms.band(scores.select("score_id", "student_id", "course_id", "semester", "score"), "score")


LETTER_GRADES_SQL = """SELECT score_id, student_id, course_id, semester, score, CASE
  WHEN score >= 85 THEN 'A' WHEN score >= 80 THEN 'AB' WHEN score >= 75 THEN 'B' WHEN score >= 70 THEN 'BC'
  WHEN score >= 60 THEN 'C' WHEN score >= 50 THEN 'D' WHEN score IS NOT NULL THEN 'E' END AS grade
FROM course_scores"""


def cohort_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each intake that passes every course it takes in semesters 1 to 3, at the first attempt."""
    return transforms.cohort_pass_rate(load(spark, data_dir, "course_scores"), pass_mark=PASS_MARK)


COHORT_PASS_RATE_SQL = """WITH passed AS (SELECT intake_year, count(*) AS n FROM (
  SELECT intake_year, student_id FROM course_scores WHERE semester IN (1, 2, 3) GROUP BY 1, 2
  HAVING bool_and(coalesce(score >= 60, false)) AND count(DISTINCT semester) = 3) GROUP BY 1)
SELECT i.intake_year, i.intake_size, coalesce(p.n, 0) AS passed_all,
       CAST(round(100 * CAST(coalesce(p.n, 0) AS DECIMAL(18,6)) / i.intake_size, 2) AS DECIMAL(5,2)) AS pass_rate_pct
FROM (SELECT intake_year, count(DISTINCT student_id) AS intake_size FROM course_scores GROUP BY 1) i
LEFT JOIN passed p USING (intake_year)"""


def prerequisite_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses taken without having passed the prerequisite in an earlier semester."""
    scores = load(spark, data_dir, "course_scores")
    taken = scores.where(F.col("prerequisite_id").isNotNull()).select(
        "score_id", "student_id", "course_id", "semester", "prerequisite_id",
        F.coalesce("min_score", F.lit(PASS_MARK)).alias("_needed"))
    earlier = scores.select("student_id", F.col("course_id").alias("prerequisite_id"),
                            F.col("semester").alias("_before"), F.col("score").alias("_score"))
    # a student takes a course a few times at most, so the join stays near the size of its input
    tried = taken.join(earlier.where("_score IS NOT NULL"), ["student_id", "prerequisite_id"]).where("_before < semester")
    best = tried.groupBy("score_id").agg(F.max("_score").alias("best_score"))
    return (taken.join(best, "score_id", "left").where("best_score IS NULL OR best_score < _needed")
            .select("score_id", "student_id", "course_id", "semester", "prerequisite_id", "best_score"))


PREREQUISITE_VIOLATIONS_SQL = """SELECT score_id, student_id, course_id, semester, prerequisite_id, best_score FROM (
  SELECT t.*, (SELECT max(p.score) FROM course_scores p WHERE p.student_id = t.student_id
                 AND p.course_id = t.prerequisite_id AND p.semester < t.semester) AS best_score
  FROM course_scores t WHERE prerequisite_id IS NOT NULL)
WHERE best_score IS NULL OR best_score < coalesce(min_score, 60)"""


# Grade points are counted in halves: a score at or above the number earns so many.
HALF_POINTS = ((85, 8), (80, 7), (75, 6), (70, 5), (60, 4), (50, 2))


def student_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credits and grade-point average of each student per semester and so far; retaken courses count once.

    The best attempt at a course so far is a running maximum.  Only where it changes do
    the totals change, by the difference to the attempt that counted before, so each
    semester needs no second look at earlier ones.
    """
    half_points = F.lit(0)
    for score, points in reversed(HALF_POINTS):
        half_points = F.when(F.col("score") >= score, points).otherwise(half_points)
    scores = load(spark, data_dir, "course_scores").where("score IS NOT NULL")
    # the highest score, then the smallest id
    attempt = F.struct("score", (-F.col("score_id")).alias("order"), "credits", (F.col("credits") * half_points).alias("points"))
    best = scores.groupBy("student_id", "course_id", "semester").agg(F.max(attempt).alias("there"))
    course = Window.partitionBy("student_id", "course_id").orderBy("semester")
    best = best.withColumn("so_far", F.max("there").over(course.rowsBetween(Window.unboundedPreceding, 0)))
    best = best.withColumn("before", F.lag("so_far").over(course))
    gained = lambda c: F.col(f"so_far.{c}") - F.coalesce(f"before.{c}", F.lit(0))
    semesters = best.groupBy("student_id", "semester").agg(
        F.sum("there.credits").alias("credits"), F.sum("there.points").alias("points"),
        F.sum(gained("credits")).alias("more_credits"), F.sum(gained("points")).alias("more_points"))
    so_far = Window.partitionBy("student_id").orderBy("semester")
    totals = semesters.withColumns({f"total_{c}": F.sum(f"more_{c}").over(so_far) for c in ("credits", "points")})
    gpa = lambda of: round_ratio(f"{of}points", F.col(f"{of}credits") * 2, 2, 5)
    return totals.select("student_id", "semester", "credits", gpa("").alias("semester_gpa"), "total_credits", gpa("total_").alias("total_gpa"))


STUDENT_TRANSCRIPT_SQL = f"""WITH s AS (SELECT *, CASE WHEN score >= 85 THEN 8 WHEN score >= 80 THEN 7 WHEN score >= 75 THEN 6
  WHEN score >= 70 THEN 5 WHEN score >= 60 THEN 4 WHEN score >= 50 THEN 2 ELSE 0 END * credits AS points
  FROM course_scores WHERE score IS NOT NULL),
t AS (SELECT DISTINCT student_id, semester FROM s),
a AS (SELECT t.student_id, t.semester, s.credits, s.points, s.semester = t.semester AS here,
        row_number() OVER (PARTITION BY t.student_id, t.semester, course_id ORDER BY score DESC, score_id) AS all_rank,
        row_number() OVER (PARTITION BY t.student_id, t.semester, course_id, s.semester ORDER BY score DESC, score_id) AS rank
      FROM t JOIN s ON s.student_id = t.student_id AND s.semester <= t.semester),
g AS (SELECT student_id, semester, sum(credits) FILTER (here AND rank = 1) AS credits, sum(points) FILTER (here AND rank = 1) AS points,
        sum(credits) FILTER (all_rank = 1) AS total_credits, sum(points) FILTER (all_rank = 1) AS total_points FROM a GROUP BY 1, 2)
SELECT student_id, semester, credits, {sql_round_ratio("points", "credits * 2")} AS semester_gpa,
       total_credits, {sql_round_ratio("total_points", "total_credits * 2")} AS total_gpa FROM g"""
