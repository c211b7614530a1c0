"""Industry affinity: how often the same clients buy in two industries.

Each client's industries are gathered as a set, and every pair in a set counts
one client. Spark adds the pairs up inside each task before it shuffles them,
so a task sends at most one row per pair of industries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.operators.cleaning import with_clean
from spendwise.settings import ensure_checkpoint_dir

MIN_SUPPORT = 0.01


def industry_affinity_pairs(tx: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Ordered industry pairs bought by the same clients, with support, confidence and lift.

    Only pairs bought together by at least ``min_support`` of all buying
    clients are returned.
    """
    ensure_checkpoint_dir(tx.sparkSession)
    bought = (tx.where(F.col("client_id").isNotNull()).groupBy("client_id")
              .agg(F.collect_set("merchant_industry").alias("industries")))
    counts = (bought.select(F.explode("industries").alias("industry_a"), "industries")
              .select("industry_a", F.explode("industries").alias("industry_b"))
              .groupBy("industry_a", "industry_b").agg(F.count(F.lit(1)).alias("n"))
              .checkpoint(eager=True))
    clients = float(bought.count())
    alone = counts.where(F.col("industry_a") == F.col("industry_b"))
    pairs = (counts.where((F.col("industry_a") != F.col("industry_b"))
                          & (F.col("n") >= min_support * clients))
             .join(alone.select("industry_a", F.col("n").alias("na")), "industry_a")
             .join(alone.select("industry_b", F.col("n").alias("nb")), "industry_b"))
    confidence = F.col("n") / F.col("na")
    return pairs.select(
        "industry_a", "industry_b", F.col("n").alias("both_clients"),
        (F.col("n") / F.lit(clients)).alias("support"), confidence.alias("confidence"),
        (confidence / (F.col("nb") / F.lit(clients))).alias("lift"))


# --- oracle SQL (DuckDB): the same counts by a plain self join --------------

INDUSTRY_AFFINITY_PAIRS_SQL = with_clean("""
SELECT a.merchant_industry AS industry_a, b.merchant_industry AS industry_b,
       count(*) AS both_clients,
       count(*) / any_value(c.total) AS support,
       count(*) / any_value(na.n) AS confidence,
       (count(*) / any_value(na.n)) / (any_value(nb.n) / any_value(c.total)) AS lift
FROM b a JOIN b b ON a.client_id = b.client_id AND a.merchant_industry <> b.merchant_industry
JOIN (SELECT merchant_industry, CAST(count(*) AS DOUBLE) AS n FROM b GROUP BY 1) na
  ON na.merchant_industry = a.merchant_industry
JOIN (SELECT merchant_industry, CAST(count(*) AS DOUBLE) AS n FROM b GROUP BY 1) nb
  ON nb.merchant_industry = b.merchant_industry
CROSS JOIN (SELECT CAST(count(DISTINCT client_id) AS DOUBLE) AS total FROM b) c
GROUP BY 1, 2 HAVING count(*) >= 0.01 * any_value(c.total)
""", b="""SELECT DISTINCT client_id, merchant_industry FROM tx WHERE client_id IS NOT NULL""")
