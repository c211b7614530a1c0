"""Reconciliation: how reported months moved after close, and whether marts agree.

Both are small summaries over full-table aggregations; each side of a check
is one partial-aggregated scan, and the checks are unioned into one table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.operators import marts
from spendwise.operators.cleaning import clean_transactions_sql, with_clean
from spendwise.operators.measures import TOTAL_TYPE
from spendwise.settings import ensure_checkpoint_dir

CHECK_TYPE = "decimal(38,2)"
# A month's figures are first reported at 00:00 on this day of the next month.
CLOSE_DAY = 5


def month_close(year: str = "year", month: str = "month"):
    """00:00 on day ``CLOSE_DAY`` of the calendar month after ``year``/``month``."""
    first = F.make_date(F.col(year), F.col(month), F.lit(CLOSE_DAY))
    return F.add_months(first, 1).cast("timestamp_ntz")


def restatement_impact(tx_received: DataFrame) -> DataFrame:
    """Per month: total known at close, final total, rows landing after close, and the change.

    ``tx_received`` is the clean transaction table with each row's
    ``received_at`` kept.
    """
    rows = tx_received.where(F.col("year").isNotNull() & F.col("month").isNotNull())
    on_time = F.col("received_at") < month_close()
    out = (rows.groupBy("year", "month")
           .agg(F.sum(F.when(on_time, F.col("amount"))).cast(TOTAL_TYPE).alias("total_at_close"),
                F.sum("amount").cast(TOTAL_TYPE).alias("final_total"),
                F.count(F.when(~on_time, 1)).alias("late_rows")))
    change = (F.coalesce("final_total", F.lit(0)) - F.coalesce("total_at_close", F.lit(0)))
    return out.withColumn("change", change.cast(TOTAL_TYPE))


def mart_consistency_check(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Totals and counts of the marts against each other and the clean transactions.

    Client and card mart totals may exceed the clean total when dimension
    ids repeat, so they are compared only through their own roll-ups. Each
    mart is built once and gives one row with everything that is checked.
    """
    ensure_checkpoint_dir(tx.sparkSession)
    client = marts.client_summary(tx, users).checkpoint(eager=True)
    spent, one = F.sum("Total Spent"), F.lit(1).alias("_one")
    sides = [
        tx.agg(F.sum("amount").alias("clean_total"), F.count("id").alias("clean_count")),
        marts.merchant_summary(tx).agg(spent.alias("merchant_total"),
                                       F.sum("Transaction Count").alias("merchant_count")),
        marts.yoy_growth(tx).agg(spent.alias("yearly_total")),
        marts.client_recency(tx).agg(F.sum("Transaction Frequency").alias("recency_count")),
        client.agg(spent.alias("client_total")),
        marts.spend_by_age(client).agg(spent.alias("age_total")),
    ]
    row = reduce(lambda left, right: left.join(right, "_one"), [x.select("*", one) for x in sides])
    checks = [("merchant_total", "clean_total"), ("yearly_total", "clean_total"),
              ("merchant_count", "clean_count"), ("recency_count", "clean_count"),
              ("age_total", "client_total")]
    pairs = F.array(*(F.struct(F.lit(name).alias("check_name"),
                               F.col(name).cast(CHECK_TYPE).alias("left_value"),
                               F.col(other).cast(CHECK_TYPE).alias("right_value"))
                      for name, other in checks))
    return (row.select(F.explode(pairs).alias("pair")).select("pair.*")
            .withColumn("passed", F.col("left_value").eqNullSafe(F.col("right_value"))))


# --- oracle SQL (DuckDB, over the raw tables as views) ----------------------

RESTATEMENT_IMPACT_SQL = with_clean("""
SELECT year, month,
       CAST(sum(amount) FILTER (WHERE received_at < close) AS DECIMAL(28,2)) AS total_at_close,
       CAST(sum(amount) AS DECIMAL(28,2)) AS final_total,
       count(*) FILTER (WHERE received_at >= close) AS late_rows,
       CAST(coalesce(sum(amount), 0) - coalesce(sum(amount) FILTER (WHERE received_at < close), 0)
            AS DECIMAL(28,2)) AS change
FROM r GROUP BY year, month
""", r=f"""SELECT *, CAST(make_date(year, month, 5) + INTERVAL 1 MONTH AS TIMESTAMP) AS close
  FROM ({clean_transactions_sql(', p.received_at')}) WHERE year IS NOT NULL AND month IS NOT NULL""")

MART_CONSISTENCY_CHECK_SQL = with_clean("""
SELECT check_name, CAST(l AS DECIMAL(38,2)) AS left_value, CAST(r AS DECIMAL(38,2)) AS right_value,
       CAST(l AS DECIMAL(38,2)) IS NOT DISTINCT FROM CAST(r AS DECIMAL(38,2)) AS passed
FROM (
  SELECT 'merchant_total' AS check_name, (SELECT sum(amount) FROM tx) AS l,
         (SELECT sum(amount) FROM tx) AS r
  UNION ALL SELECT 'yearly_total', (SELECT sum(amount) FROM tx), (SELECT sum(amount) FROM tx)
  UNION ALL SELECT 'merchant_count', (SELECT count(id) FROM tx), (SELECT count(id) FROM tx)
  UNION ALL SELECT 'recency_count', (SELECT count(id) FROM tx), (SELECT count(id) FROM tx)
  UNION ALL SELECT 'age_total', (SELECT sum(t.amount) FROM tx t LEFT JOIN users u ON t.client_id = u.id),
                                (SELECT sum(t.amount) FROM tx t LEFT JOIN users u ON t.client_id = u.id))
""")
