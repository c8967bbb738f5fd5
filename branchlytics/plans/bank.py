"""Digital bank jobs: amount anomalies, device switching, risk ranking, ledgers, volume.

Successful means status exactly BERHASIL.  Each job carries the DuckDB statement
that states the same result by brute force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchlytics.functions.expressions import (
    TXN_SUCCESS, month_start, pct, shift_months, sql_pct, sql_round_ratio, ts_literal)
from branchlytics.operators.intervals import distinct_items_in_window
from branchlytics.operators.ranking import top_dense_ranks
from branchlytics.operators.reach import earliest_arrivals, with_depth
from branchlytics.operators.trends import (
    fill_spine, month_bounds, month_spine, with_growth_scaled)
from branchlytics.operators.maintenance import new_keys
from branchlytics.operators.transforms import instalment_parts
from branchlytics.operators.transforms import instalment_schedule as schedule_instalments
from branchlytics.session import fresh_dir
from branchlytics.sources.loads import finish_load, finished_loads, in_force, next_number, unseen
from branchlytics.sources.sinks import read_table, stored, write_table
from branchlytics.sources.tables import load

AS_OF = "2026-10-01 00:00:00"
HIGH_ALERT = "TINGGI"
MONEY = T.DecimalType(30, 2)


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "bank_txns")


# Amount anomalies -------------------------------------------------------------------
def amount_anomalies_with_branch(txns: DataFrame, as_of: str = AS_OF, months: int = 6,
                                 min_txns: int = 30, sds: float = 3.0) -> DataFrame:
    """Successful transactions above their customer's mean + ``sds`` sample sd.

    Statistics cover successful transactions from ``as_of`` minus ``months``
    (inclusive) to ``as_of`` (exclusive), for customers with at least
    ``min_txns`` of them.  They are combined map-side and written before the
    join.  Joined straight from the aggregate they would fix the partitioning of
    the join; as a stored table they let adaptive execution split a customer
    that holds a large share of the rows.
    """
    lo, hi = ts_literal(shift_months(as_of, -months)), ts_literal(as_of)
    window = (txns.select("txn_id", "customer_id", "branch_id", "amount", "txn_at", "status")
              .where((F.col("status") == TXN_SUCCESS) & (F.col("txn_at") >= lo)
                     & (F.col("txn_at") < hi)))
    amount = F.col("amount").cast("double")
    stats = (window.groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg(amount).alias("mean_amount"),
                  F.stddev_samp(amount).alias("sd_amount"))
             .where(F.col("_n") >= min_txns).drop("_n"))
    folder = fresh_dir(txns.sparkSession, "customer-amounts")
    write_table(stats, folder)
    stats = read_table(txns.sparkSession, folder, stats.schema)
    return (window.join(stats, "customer_id")
            .where(amount > F.col("mean_amount") + F.lit(sds) * F.col("sd_amount"))
            .select("txn_id", "customer_id", "branch_id", "amount", "mean_amount", "sd_amount"))


def txn_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions above their customer's mean plus 3 standard deviations over 6 months."""
    return (amount_anomalies_with_branch(_txns(spark, data_dir)).drop("branch_id")
            .orderBy("customer_id", "txn_id"))


_ANOMALY_CTES = f"""win AS (
  SELECT * FROM bank_txns WHERE status = 'BERHASIL'
    AND txn_at >= TIMESTAMP '{shift_months(AS_OF, -6)}' AND txn_at < TIMESTAMP '{AS_OF}'
),
stats AS (
  SELECT customer_id, avg(CAST(amount AS DOUBLE)) AS mean_amount,
         stddev_samp(CAST(amount AS DOUBLE)) AS sd_amount
  FROM win GROUP BY customer_id HAVING count(*) >= 30
),
anomalies AS (
  SELECT w.txn_id, w.customer_id, w.branch_id, w.amount, s.mean_amount, s.sd_amount
  FROM win w JOIN stats s USING (customer_id)
  WHERE CAST(w.amount AS DOUBLE) > s.mean_amount + 3 * s.sd_amount
)"""

TXN_AMOUNT_ANOMALIES_SQL = f"""WITH {_ANOMALY_CTES}
SELECT txn_id, customer_id, amount, mean_amount, sd_amount FROM anomalies
ORDER BY customer_id, txn_id"""


# Device switching -------------------------------------------------------------------
def device_switches_with_branch(txns: DataFrame, hours: int = 24,
                                min_devices: int = 2) -> DataFrame:
    """Successful transactions preceded by ``min_devices`` or more distinct devices.

    Devices are counted on the customer's transactions of any status in
    ``[t - hours, t)``; see :mod:`branchlytics.operators.intervals`.
    """
    events = txns.select("customer_id", "device_id", "txn_at")
    queries = (txns.where(F.col("status") == TXN_SUCCESS)
               .select("txn_id", "customer_id", "branch_id", "txn_at"))
    counted = distinct_items_in_window(events, queries, "customer_id", "device_id",
                                       "txn_at", "txn_at", hours, "devices_24h")
    return counted.where(F.col("devices_24h") >= min_devices)


def device_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful transactions after activity from 2+ devices in the previous 24 hours."""
    return (device_switches_with_branch(_txns(spark, data_dir))
            .select("txn_id", "customer_id", "txn_at", "devices_24h")
            .orderBy("customer_id", "txn_at", "txn_id"))


_SWITCH_CTES = """queries AS (SELECT txn_id, customer_id, branch_id, txn_at FROM bank_txns
                  WHERE status = 'BERHASIL'),
switches AS (
  SELECT q.txn_id, q.customer_id, q.branch_id, q.txn_at, count(DISTINCT e.device_id) AS devices_24h
  FROM queries q JOIN bank_txns e
    ON e.customer_id = q.customer_id AND e.device_id IS NOT NULL
   AND e.txn_at >= q.txn_at - INTERVAL 24 HOUR AND e.txn_at < q.txn_at
  GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT e.device_id) >= 2
)"""

DEVICE_SWITCHING_SQL = f"""WITH {_SWITCH_CTES}
SELECT txn_id, customer_id, txn_at, devices_24h FROM switches ORDER BY customer_id, txn_at, txn_id"""


# Risk ranking -------------------------------------------------------------------------
def branch_fraud_risk_ranking(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Customers ranked within each branch by anomalies, device switches, high alerts.

    The three signals become indicator rows that are unioned and summed in one
    aggregate per (branch, customer), instead of three joins.
    """
    txns = _txns(spark, data_dir)
    anomalies = (amount_anomalies_with_branch(txns)
                 .select("branch_id", "customer_id", F.lit(1).alias("_a"),
                         F.lit(0).alias("_s"), F.lit(0).alias("_h")))
    switches = (device_switches_with_branch(txns)
                .select("branch_id", "customer_id", F.lit(0).alias("_a"),
                        F.lit(1).alias("_s"), F.lit(0).alias("_h")))
    alerts = (txns.where(F.col("alert_level") == HIGH_ALERT)
              .select("branch_id", "customer_id", F.lit(0).alias("_a"),
                      F.lit(0).alias("_s"), F.lit(1).alias("_h")))
    counts = (anomalies.unionByName(switches).unionByName(alerts)
              .groupBy("branch_id", "customer_id")
              .agg(F.sum("_a").cast("bigint").alias("anomaly_count"),
                   F.sum("_s").cast("bigint").alias("switch_count"),
                   F.sum("_h").cast("bigint").alias("high_alert_count")))
    ranked = top_dense_ranks(counts, ["anomaly_count", "switch_count", "high_alert_count"],
                             k, "risk_rank", partition_by=["branch_id"])
    return ranked.orderBy("branch_id", "risk_rank", "customer_id")


BRANCH_FRAUD_RISK_RANKING_SQL = f"""WITH {_ANOMALY_CTES}, {_SWITCH_CTES},
keys AS (
  SELECT branch_id, customer_id FROM anomalies UNION
  SELECT branch_id, customer_id FROM switches UNION
  SELECT branch_id, customer_id FROM bank_txns WHERE alert_level = 'TINGGI'
),
counts AS (
  SELECT k.branch_id, k.customer_id,
    (SELECT count(*) FROM anomalies a WHERE a.branch_id = k.branch_id AND a.customer_id = k.customer_id) AS anomaly_count,
    (SELECT count(*) FROM switches s WHERE s.branch_id = k.branch_id AND s.customer_id = k.customer_id) AS switch_count,
    (SELECT count(*) FROM bank_txns t WHERE t.branch_id = k.branch_id AND t.customer_id = k.customer_id
       AND t.alert_level = 'TINGGI') AS high_alert_count
  FROM keys k
),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY branch_id
                               ORDER BY anomaly_count DESC, switch_count DESC, high_alert_count DESC) AS risk_rank
  FROM counts
)
SELECT branch_id, customer_id, anomaly_count, switch_count, high_alert_count,
       CAST(risk_rank AS INTEGER) AS risk_rank
FROM ranked WHERE risk_rank <= 5 ORDER BY branch_id, risk_rank, customer_id"""


# Transfer legs -------------------------------------------------------------------------
def transfer_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each successful transfer into a debit and a credit entry that sum to 0."""
    t = (_txns(spark, data_dir)
         .select("txn_id", "account_id", "counterparty_account_id", "amount", "txn_at",
                 "txn_type", "status")
         .where((F.col("status") == TXN_SUCCESS) & (F.col("txn_type") == "transfer")
                & F.col("counterparty_account_id").isNotNull()))
    legs = F.array(
        F.struct(F.lit("debit").alias("leg"), F.col("account_id").alias("account_id"),
                 (-F.col("amount")).cast("decimal(20,2)").alias("amount")),
        F.struct(F.lit("credit").alias("leg"),
                 F.col("counterparty_account_id").alias("account_id"),
                 F.col("amount").cast("decimal(20,2)").alias("amount")))
    return (t.select("txn_id", "txn_at", F.inline(legs))
            .select("txn_id", "leg", "account_id", "amount", "txn_at"))


TRANSFER_LEGS_SQL = """
SELECT txn_id, 'debit' AS leg, account_id, -amount AS amount, txn_at FROM bank_txns
WHERE status = 'BERHASIL' AND txn_type = 'transfer' AND counterparty_account_id IS NOT NULL
UNION ALL
SELECT txn_id, 'credit' AS leg, counterparty_account_id AS account_id, amount, txn_at FROM bank_txns
WHERE status = 'BERHASIL' AND txn_type = 'transfer' AND counterparty_account_id IS NOT NULL
ORDER BY txn_id, leg"""


# Branch month volume -----------------------------------------------------------------
def branch_month_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful count and amount per branch and month, gaps filled, with growth."""
    t = (_txns(spark, data_dir).select("branch_id", "txn_at", "amount", "status")
         .withColumn("month", month_start("txn_at")))
    ok = F.col("status") == TXN_SUCCESS
    facts = (t.groupBy("branch_id", "month")
             .agg(F.count_if(ok).alias("txn_count"),
                  F.sum(F.when(ok, F.col("amount"))).alias("total_amount")))
    spine = month_spine(facts, "branch_id", month_bounds(facts, "month"))
    filled = fill_spine(spine, facts, ["branch_id", "month"],
                        {"txn_count": "bigint", "total_amount": "decimal(30,2)"})
    return (with_growth_scaled(filled, "branch_id", "month", "total_amount", 2,
                               "_prev", "growth_pct")
            .select("branch_id", "month", "txn_count", "total_amount", "growth_pct")
            .orderBy("branch_id", "month"))


BRANCH_MONTH_VOLUME_SQL = f"""WITH t AS (
  SELECT *, CAST(date_trunc('month', txn_at) AS DATE) AS month FROM bank_txns
),
bounds AS (SELECT min(month) AS lo, max(month) AS hi FROM t),
months AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                              INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds),
spine AS (SELECT b.branch_id, m.month FROM (SELECT DISTINCT branch_id FROM t) b CROSS JOIN months m),
agg AS (SELECT branch_id, month, count(*) FILTER (WHERE status = 'BERHASIL') AS n,
               sum(amount) FILTER (WHERE status = 'BERHASIL') AS amt FROM t GROUP BY 1, 2),
filled AS (SELECT s.branch_id, s.month, coalesce(a.n, 0) AS txn_count,
                  CAST(coalesce(a.amt, 0) AS DECIMAL(30,2)) AS total_amount
           FROM spine s LEFT JOIN agg a USING (branch_id, month)),
g AS (SELECT *, lag(total_amount) OVER (PARTITION BY branch_id ORDER BY month) AS prev FROM filled)
SELECT branch_id, month, txn_count, total_amount,
       {sql_round_ratio("(total_amount - prev) * 10000", "prev * 100")} AS growth_pct
FROM g ORDER BY branch_id, month"""


# Customer monthly flows ------------------------------------------------------------------
# Transaction types as the bank writes them: deposit, withdrawal, transfer, bill payment, card spend.
TXN_TYPES = ("setor", "tarik", "transfer", "pembayaran", "belanja_kartu")


def customer_monthly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful amounts per customer and month, one column per transaction type.

    A pivot over the fixed list of types written as conditional sums, so the
    count and every type come out of a single map-side-combined aggregate.
    """
    t = (_txns(spark, data_dir).select("customer_id", "txn_at", "txn_type", "amount", "status")
         .where(F.col("status") == TXN_SUCCESS)
         .withColumn("month", month_start("txn_at")))
    per_type = [F.coalesce(F.sum(F.when(F.col("txn_type") == k, F.col("amount"))), F.lit(0))
                .cast("decimal(30,2)").alias(k) for k in TXN_TYPES]
    return (t.groupBy("customer_id", "month")
            .agg(F.count(F.lit(1)).alias("txn_count"), *per_type)
            .orderBy("customer_id", "month"))


CUSTOMER_MONTHLY_FLOWS_SQL = """
SELECT customer_id, CAST(date_trunc('month', txn_at) AS DATE) AS month, count(*) AS txn_count,
""" + ",\n".join(
    f"       coalesce(sum(amount) FILTER (WHERE txn_type = '{k}'), 0) AS {k}" for k in TXN_TYPES
) + """
FROM bank_txns WHERE status = 'BERHASIL' GROUP BY 1, 2 ORDER BY 1, 2"""


# Channel mix ------------------------------------------------------------------------------
def channel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful transactions per branch and channel, with the channel's share of the branch.

    One aggregate per (branch, channel); the branch totals come from a window
    over those few rows, not from a second pass over the transactions.
    """
    t = (_txns(spark, data_dir).select("branch_id", "channel", "amount", "status")
         .where(F.col("status") == TXN_SUCCESS))
    per_channel = (t.groupBy("branch_id", "channel")
                   .agg(F.count(F.lit(1)).alias("txn_count"),
                        F.sum("amount").cast("decimal(30,2)").alias("total_amount")))
    branch_total = F.sum("txn_count").over(Window.partitionBy("branch_id"))
    return (per_channel.withColumn("_branch_txns", branch_total)
            .withColumn("share_pct", pct("txn_count", "_branch_txns"))
            .drop("_branch_txns").orderBy("branch_id", "channel"))


CHANNEL_MIX_SQL = f"""WITH c AS (
  SELECT branch_id, channel, count(*) AS txn_count, sum(amount) AS total_amount
  FROM bank_txns WHERE status = 'BERHASIL' GROUP BY 1, 2
)
SELECT branch_id, channel, txn_count, total_amount,
       {sql_pct("txn_count", "sum(txn_count) OVER (PARTITION BY branch_id)")} AS share_pct
FROM c ORDER BY branch_id, channel"""


# Bank loans -----------------------------------------------------------------------------
def instalment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly instalments of each bank loan: principal part, flat interest and due date."""
    return schedule_instalments(load(spark, data_dir, "bank_loans"))


def loan_arrears(spark: SparkSession, data_dir: str, as_of: str = "2026-10-01") -> DataFrame:
    """Arrears of each running or bad loan at ``as_of``: instalments due, payments, amount and days overdue.

    Successful payments settle the oldest instalments first.
    """
    day, before = F.lit(as_of).cast("date"), ts_literal(f"{as_of} 00:00:00")
    money = "decimal(30,2)"
    principal, interest = instalment_parts("principal", "tenor_months", "monthly_rate")
    months = F.when(F.col("tenor_months") >= 1, F.sequence(F.lit(1), F.col("tenor_months")))
    paid = F.filter("payments", lambda p: (p["status"] == TXN_SUCCESS) & (p["paid_at"] < before))
    loans = load(spark, data_dir, "bank_loans").where(F.col("status").isin("AKTIF", "MACET")).select(
        "loan_id", "customer_id", "start_date", (principal + interest).alias("_each"),
        F.filter(months, lambda k: F.add_months(F.col("start_date"), k) < day).alias("_due"),
        F.coalesce(F.aggregate(paid, F.lit(0).cast(money),
                               lambda total, p: (total + F.coalesce(p["amount"], F.lit(0))).cast(money)),
                   F.lit(0)).cast(money).alias("paid_amount"))
    unpaid = F.filter("_due", lambda k: F.col("_each") * k > F.col("paid_amount"))
    loans = loans.withColumns({
        "due_amount": F.when(F.size("_due") > 0, F.col("_each") * F.size("_due")).otherwise(0).cast(money),
        "overdue_since": F.add_months("start_date", F.try_element_at(unpaid, F.lit(1)))})
    return loans.select(
        "loan_id", "customer_id", "due_amount", "paid_amount",
        F.greatest(F.col("due_amount") - F.col("paid_amount"), F.lit(0)).cast(money).alias("arrears"),
        "overdue_since", F.coalesce(F.datediff(day, "overdue_since"), F.lit(0)).alias("days_overdue"))


LOAN_ARREARS_SQL = """WITH l AS (
  SELECT loan_id, customer_id, start_date, tenor_months,
    round(CAST(principal AS DECIMAL(28,10)) / nullif(tenor_months, 0), 2) + round(principal * monthly_rate, 2) AS each_month,
    coalesce((SELECT sum(coalesce(x.amount, 0)) FROM (SELECT unnest(payments) AS x)
              WHERE x.status = 'BERHASIL' AND x.paid_at < TIMESTAMP '2026-10-01'), 0) AS paid
  FROM bank_loans WHERE status IN ('AKTIF', 'MACET')),
k AS (SELECT loan_id, unnest(range(1, tenor_months + 1)) AS k FROM l),
due AS (SELECT loan_id, CAST(start_date + to_months(CAST(k AS INTEGER)) AS DATE) AS due_on,
               CAST(round(k * each_month, 2) AS DECIMAL(30,2)) AS total, paid
        FROM k JOIN l USING (loan_id) WHERE start_date + to_months(CAST(k AS INTEGER)) < DATE '2026-10-01'),
s AS (SELECT loan_id, max(total) AS due_amount, min(due_on) FILTER (WHERE total > paid) AS since FROM due GROUP BY 1)
SELECT loan_id, customer_id, coalesce(due_amount, 0) AS due_amount, paid AS paid_amount,
  greatest(coalesce(due_amount, 0) - paid, 0) AS arrears, since AS overdue_since,
  coalesce(date_diff('day', since, DATE '2026-10-01'), 0) AS days_overdue
FROM l LEFT JOIN s USING (loan_id)"""


def loan_payment_allocation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Match the payments of each loan to the instalments that they settle, oldest instalment first.

    Payments in order cover stretches of the money paid so far, and equal instalments
    cover stretches of the money owed.  Which instalments a payment touches follows from
    its two ends, so nothing is joined.  Reversals are taken off the end.  Money beyond
    the last instalment goes to ``money_left_over`` under ``out_dir``.
    """
    principal, interest = instalment_parts("principal", "tenor_months", "monthly_rate")
    each = F.greatest(F.coalesce(principal + interest, F.lit(0)), F.lit(0)).cast("decimal(21,2)")
    count = F.greatest(F.coalesce("tenor_months", F.lit(0)), F.lit(0))
    terms = ["loan_id", "start_date", "each", "count"]
    paid = (load(spark, data_dir, "bank_loans").select("loan_id", "start_date", each.alias("each"), count.alias("count"), F.inline("payments"))
            .where((F.col("status") == TXN_SUCCESS) & F.col("payment_id").isNotNull() & F.col("paid_at").isNotNull() & F.col("amount").isNotNull())
            .groupBy(*terms, "payment_id").agg(F.sum("amount").cast(MONEY).alias("amount"), F.min("paid_at").alias("paid_at")))
    loan = Window.partitionBy("loan_id")
    paid = paid.withColumn("kept", F.sum("amount").over(loan)).where("amount > 0").withColumn(
        "end", F.sum("amount").over(loan.orderBy("paid_at", "payment_id")))
    paid = paid.select(*terms, "payment_id", "paid_at", (F.col("end") - F.col("amount")).cast(MONEY).alias("start"),
                       F.least("end", "kept").cast(MONEY).alias("end")).where("start < end")
    owed = (F.col("each") * F.col("count")).cast(MONEY)
    over = paid.where(F.col("end") > owed).select(
        "loan_id", "payment_id", "paid_at", (F.col("end") - F.greatest(F.col("start"), owed)).cast(MONEY).alias("amount"))
    write_table(over, f"{out_dir or fresh_dir(spark, 'loan-payments')}/money_left_over")
    # a quotient may be rounded up to the next whole number, so one instalment more is looked at on that side
    first = F.greatest(F.floor(F.col("start") / F.col("each")), F.lit(1)).cast("int")
    last = F.least(F.floor(F.col("end") / F.col("each")) + 1, F.col("count")).cast("int")
    number = F.col("instalment")
    part = F.least(F.col("end"), F.col("each") * number) - F.greatest(F.col("start"), F.col("each") * (number - 1))
    settled = paid.where((F.col("each") > 0) & (F.col("start") < owed)).withColumn("instalment", F.explode(F.sequence(first, last)))
    return settled.select("loan_id", "instalment", "payment_id", F.add_months("start_date", number).alias("due_date"), "paid_at",
                          part.cast(MONEY).alias("amount")).where("amount > 0")


LOAN_PAYMENT_ALLOCATION_SQL = """WITH l AS (SELECT loan_id, start_date, tenor_months, payments,
    CAST(round(CAST(principal AS DECIMAL(28,10)) / nullif(tenor_months, 0), 2) AS DECIMAL(20,2)) + round(principal * monthly_rate, 2) AS each_month
  FROM bank_loans),
i AS (SELECT loan_id, CAST(k AS INTEGER) AS instalment, CAST(start_date + to_months(CAST(k AS INTEGER)) AS DATE) AS due_date,
             round(each_month * (k - 1), 2) AS low, round(each_month * k, 2) AS high
      FROM (SELECT *, unnest(range(1, tenor_months + 1)) AS k FROM l)),
p AS (SELECT loan_id, p.payment_id AS payment_id, min(p.paid_at) AS paid_at, sum(p.amount) AS amount
      FROM (SELECT loan_id, unnest(payments) AS p FROM l)
      WHERE p.status = 'BERHASIL' AND p.payment_id IS NOT NULL AND p.paid_at IS NOT NULL AND p.amount IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, sum(amount) OVER (PARTITION BY loan_id) AS kept FROM p),
c AS (SELECT *, sum(amount) OVER (PARTITION BY loan_id ORDER BY paid_at, payment_id) AS total FROM r WHERE amount > 0)
SELECT loan_id, instalment, payment_id, due_date, paid_at,
       least(total, kept, high) - greatest(total - amount, low) AS amount
FROM c JOIN i USING (loan_id) WHERE least(total, kept, high) > greatest(total - amount, low)"""


# Devices and statements that grow with each load ------------------------------------------
DEVICE = T.StructType([T.StructField("device_key", T.LongType()), T.StructField("device_id", T.StringType()),
                       T.StructField("first_month", T.DateType()), T.StructField("load", T.LongType())])
KEYED_TXN = T.StructType([T.StructField("txn_id", T.LongType()), T.StructField("device_key", T.LongType()),
                          T.StructField("txn_month", T.DateType()), T.StructField("load", T.LongType())])


def bank_device_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the devices of new transactions to the stored dimension; known devices keep their key.

    New ones get the next keys by the month that brings them, then ``device_id``, so
    months loaded one by one and months loaded together get the same keys.  With
    ``out_dir`` a run continues from what earlier runs stored there; transactions that
    are stored already change nothing.  Each transaction's ``device_key`` is written
    to ``txn_devices``.
    """
    out = out_dir or fresh_dir(spark, "devices")
    log, devices, keyed = (f"{out}/{name}" for name in ("device_loads", "devices", "txn_devices"))
    loads = finished_loads(spark, log)
    number = next_number(loads)
    known = stored(spark, devices, DEVICE).where(F.col("load") < number)
    txns = (load(spark, data_dir, "bank_txns").where("device_id IS NOT NULL")
            .select("txn_id", "txn_at", "device_id"))
    txns = unseen(txns, stored(spark, keyed, KEYED_TXN).where(F.col("load") < number), "txn_id", "txn_at", "txn_month")
    first = txns.agg(F.min("txn_at")).first()[0]
    if first is not None:
        used = txns.groupBy("device_id").agg(month_start(F.min("txn_at")).alias("first_month"))
        write_table(new_keys(known, used, ["device_id"], "device_key", ["first_month", "device_id"]), f"{devices}/load={number}")
        known = stored(spark, devices, DEVICE).where(F.col("load") <= number)
        write_table(txns.join(known.select("device_id", "device_key"), "device_id")
                    .select("txn_id", "device_key", month_start("txn_at").alias("txn_month")),
                    f"{keyed}/load={number}", ["txn_month"], ["txn_id"])
        finish_load(spark, log, number, first.date().replace(day=1))
    return known.drop("load")


BANK_DEVICE_DIMENSION_SQL = """WITH d AS (
  SELECT device_id, CAST(min(date_trunc('month', txn_at)) AS DATE) AS first_month
  FROM bank_txns WHERE device_id IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY first_month, device_id) AS device_key, device_id, first_month FROM d"""


STATEMENT = T.StructType([
    T.StructField("account_id", T.LongType()), T.StructField("month", T.DateType()),
    *[T.StructField(c, MONEY) for c in ("opening_balance", "money_in", "money_out", "closing_balance")],
    T.StructField("load", T.LongType())])
LOADED_TXN = T.StructType([T.StructField("txn_id", T.LongType()), T.StructField("txn_month", T.DateType()),
                           T.StructField("load", T.LongType())])


def account_movements(txns: DataFrame) -> DataFrame:
    """Money in and out per account and month; a transfer also reaches its counterparty."""
    amount, none = F.col("amount"), F.lit(0).cast("decimal(20,2)")
    spent = F.col("txn_type").isin("tarik", "transfer", "pembayaran", "belanja_kartu")
    own = F.when((F.col("txn_type") == "setor") | spent, F.col("account_id"))
    other = F.when(F.col("txn_type") == "transfer", F.col("counterparty_account_id"))
    moves = F.array(
        F.struct(own.alias("account_id"), F.when(spent, none).otherwise(amount).alias("money_in"),
                 F.when(spent, amount).otherwise(none).alias("money_out")),
        F.struct(other.alias("account_id"), amount.alias("money_in"), none.alias("money_out")))
    return (txns.where(F.col("status") == TXN_SUCCESS)
            .select(month_start("txn_at").alias("month"), F.inline(moves)).where("account_id IS NOT NULL")
            .groupBy("account_id", "month")
            .agg(*[F.sum(c).cast("decimal(30,2)").alias(c) for c in ("money_in", "money_out")]))


def account_monthly_statement(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append account statements to the stored ones: opening balance, money in and out, closing balance.

    With ``out_dir`` a run continues from what earlier runs stored there, so next
    month's transactions alone are enough.  Transactions that are stored already change
    nothing; late ones of an earlier month are added to it and carried through the
    balances after it.
    """
    out = out_dir or fresh_dir(spark, "statements")
    log, statements, loaded, moved = (f"{out}/{name}" for name in ("statement_loads", "statements", "loaded_txns", "movements"))
    loads = finished_loads(spark, log)
    number = next_number(loads)
    old = stored(spark, statements, STATEMENT).where(in_force(loads))
    txns = unseen(load(spark, data_dir, "bank_txns").where(F.col("status") == TXN_SUCCESS),
                  stored(spark, loaded, LOADED_TXN).where(F.col("load") < number), "txn_id", "txn_at", "txn_month")
    movements = account_movements(txns)
    write_table(movements, f"{moved}/load={number}")
    movements = read_table(spark, f"{moved}/load={number}", movements.schema)
    first = movements.agg(F.min("month")).first()[0]
    if first is not None:
        write_table(txns.select("txn_id", month_start("txn_at").alias("txn_month")), f"{loaded}/load={number}", ["txn_month"], ["txn_id"])
        before = old.where(F.col("month") < F.lit(first)).groupBy("account_id").agg(F.max_by("closing_balance", "month").alias("balance"))
        months = (old.where(F.col("month") >= F.lit(first)).select(*movements.columns).unionByName(movements)
                  .groupBy("account_id", "month").agg(*[F.sum(c).cast(MONEY).alias(c) for c in ("money_in", "money_out")]))
        change = F.col("money_in") - F.col("money_out")
        closing = F.coalesce("balance", F.lit(0)) + F.sum(change).over(Window.partitionBy("account_id").orderBy("month"))
        write_table(months.join(before, "account_id", "left").select(
            "account_id", "month", (closing - change).cast(MONEY).alias("opening_balance"), "money_in", "money_out",
            closing.cast(MONEY).alias("closing_balance")), f"{statements}/load={number}", ["month"], ["account_id"])
        finish_load(spark, log, number, first)
        loads.append((number, first))
    return stored(spark, statements, STATEMENT).where(in_force(loads)).drop("load")


ACCOUNT_MONTHLY_STATEMENT_SQL = """WITH m AS (
  SELECT account_id, txn_at, CASE WHEN txn_type = 'setor' THEN amount ELSE 0 END AS i,
         CASE WHEN txn_type = 'setor' THEN 0 ELSE amount END AS o
  FROM bank_txns WHERE status = 'BERHASIL' AND txn_type IN ('setor', 'tarik', 'transfer', 'pembayaran', 'belanja_kartu')
  UNION ALL
  SELECT counterparty_account_id, txn_at, amount, 0 FROM bank_txns
  WHERE status = 'BERHASIL' AND txn_type = 'transfer' AND counterparty_account_id IS NOT NULL),
s AS (SELECT account_id, CAST(date_trunc('month', txn_at) AS DATE) AS month, sum(i) AS i, sum(o) AS o
      FROM m WHERE account_id IS NOT NULL GROUP BY 1, 2)
SELECT account_id, month, sum(i - o) OVER w - (i - o) AS opening_balance, i AS money_in, o AS money_out,
       sum(i - o) OVER w AS closing_balance
FROM s WINDOW w AS (PARTITION BY account_id ORDER BY month)"""


# Where money from high-risk accounts went ----------------------------------------------------
def fraud_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that money from high-risk accounts can have reached, through any number of transfers.

    An account is reached by a high alert of its own, or by a successful transfer from an
    account that was reached before.  ``via_txn_id`` leads back to the alert.
    """
    txns = load(spark, data_dir, "bank_txns")
    alerts = txns.where(F.col("alert_level") == HIGH_ALERT).groupBy(F.col("account_id").alias("node")).agg(F.min("txn_at").alias("at"))
    transfers = txns.where((F.col("txn_type") == "transfer") & (F.col("status") == TXN_SUCCESS) & F.col("counterparty_account_id").isNotNull()).select(
        F.col("account_id").alias("source"), F.col("counterparty_account_id").alias("target"), F.col("txn_at").alias("at"), "txn_id")
    reached = earliest_arrivals(alerts, transfers)
    # the transfer behind each arrival: at that very time, from an account reached before
    before = reached.select(F.col("node").alias("source"), F.col("at").alias("since"))
    via = (transfers.withColumnRenamed("target", "node").join(reached, ["node", "at"]).join(before, "source").where("since < at")
           .groupBy("node").agg(F.min(F.struct("txn_id", "source")).alias("via")))
    own = alerts.select("node", F.col("at").alias("alert_at"))
    trail = reached.join(own, "node", "left").join(via, "node", "left").withColumn(
        "via", F.when(F.col("alert_at").isNull() | (F.col("alert_at") > F.col("at")), F.col("via")))
    found = with_depth(trail.select("node", F.col("via.source").alias("parent"), "at", F.col("via.txn_id").alias("via_txn_id")))
    return found.select(F.col("node").alias("account_id"), F.col("at").alias("reached_at"), "via_txn_id", "steps")


FRAUD_MONEY_TRAIL_SQL = """WITH RECURSIVE t AS (
  SELECT txn_id, account_id AS a, counterparty_account_id AS b, txn_at FROM bank_txns
  WHERE txn_type = 'transfer' AND status = 'BERHASIL' AND counterparty_account_id IS NOT NULL),
own AS (SELECT account_id AS a, min(txn_at) AS since FROM bank_txns WHERE alert_level = 'TINGGI' GROUP BY 1),
r(a, since) AS (SELECT a, since FROM own UNION SELECT t.b, t.txn_at FROM r JOIN t ON t.a = r.a AND t.txn_at > r.since),
e AS (SELECT a, min(since) AS since FROM r GROUP BY 1),
v AS (SELECT t.b AS a, min(txn_id) AS txn_id, arg_min(t.a, txn_id) AS parent FROM t JOIN e ON e.a = t.b AND e.since = t.txn_at
      JOIN e p ON p.a = t.a AND p.since < t.txn_at LEFT JOIN own ON own.a = t.b AND own.since = t.txn_at WHERE own.a IS NULL GROUP BY 1),
d(a, steps) AS (SELECT e.a, 0 FROM e LEFT JOIN v USING (a) WHERE v.a IS NULL UNION ALL SELECT v.a, d.steps + 1 FROM d JOIN v ON v.parent = d.a)
SELECT e.a AS account_id, e.since AS reached_at, v.txn_id AS via_txn_id, d.steps FROM e JOIN d ON d.a = e.a LEFT JOIN v ON v.a = e.a"""
