"""Purchase anomaly scores from per-card behaviour learned on the purchase history.

The model is a set of smoothed frequency tables and amount statistics, each
a group-by over the history:

* amount: z-score of log(1 + |amount|) against the card's own history,
  shrunk toward the population for cards with few purchases;
* merchant, hour of day and merchant state: surprise ``-log p`` of the value
  given the card, with add-one smoothing;
* card facts: a purchase after the card's expiry, or by a client other than
  the card's listed owners, and an unknown client.

The score is the sum of the components. Every table joins back on a fine
key (card plus value), so no card's history is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwise.functions.calendar import calendar_date
from spendwise.functions.money import parse_amount

PRIOR_WEIGHT = 5.0
FLAG_WEIGHT = 3.0
HOURS = 24
# Stands for a missing card or merchant.
NO_KEY = -1


def _counts(rows: DataFrame, value: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Purchases per card and ``value`` (as ``name``), and each card's number of distinct values."""
    pair = rows.groupBy("_card", value).agg(F.count(F.lit(1)).alias(name))
    return pair, pair.groupBy("_card").agg(F.count(F.lit(1)).alias(f"{name}_kinds"))


def _surprise(count: Column, kinds: Column) -> Column:
    """-log((n(card, value) + 1) / (n(card) + distinct values of card + 1))."""
    return -F.log((count + 1) / (F.col("_purchases") + kinds + 1))


def _card_habits(rows: DataFrame) -> DataFrame:
    """One row per card: its amounts' shrunk mean and deviation, and its purchases in each hour."""
    x = F.log1p(F.abs(F.col("amount").cast("double")))
    amounts = [F.avg(x), F.stddev_pop(x)]
    pop = rows.agg(*[c.alias(n) for c, n in zip(amounts, ("_pm", "_ps"))])
    by_hour = F.array(*[F.count_if(F.hour("date") == h) for h in range(HOURS)],
                      F.count_if(F.col("date").isNull()))
    card = rows.groupBy("_card").agg(
        F.count(F.lit(1)).alias("_purchases"), F.count(x).alias("_n"), by_hour.alias("_by_hour"),
        *[c.alias(n) for c, n in zip(amounts, ("_cm", "_cs"))])
    w = F.col("_n") / (F.col("_n") + PRIOR_WEIGHT)
    return card.crossJoin(F.broadcast(pop)).select(
        "_card", "_purchases", "_by_hour",
        (w * F.coalesce("_cm", "_pm") + (1 - w) * F.col("_pm")).alias("_mu"),
        F.greatest(w * F.coalesce("_cs", "_ps") + (1 - w) * F.col("_ps"), F.lit(1e-6)).alias("_sd"))


def _card_users(rows: DataFrame, clean_cards: DataFrame, users: DataFrame) -> DataFrame:
    """One row per card and client that bought with it: the card's expiry and what doesn't fit."""
    facts = (clean_cards.groupBy(F.col("id").alias("card_id"))
             .agg(F.max("expires_date").alias("_expires"), F.lit(True).alias("_listed")))
    owners = (clean_cards.where(F.col("client_id").isNotNull())
              .select(F.col("id").alias("card_id"), "client_id").distinct()
              .withColumn("_owner", F.lit(True)))
    known = (users.select(F.col("id").alias("client_id")).distinct()
             .withColumn("_known", F.lit(True)))
    used = (rows.select("card_id", "client_id").distinct()
            .join(facts, "card_id", "left").join(owners, ["card_id", "client_id"], "left")
            .join(known, "client_id", "left"))
    has_client = F.col("client_id").isNotNull()
    return used.select(
        F.coalesce("card_id", F.lit(NO_KEY)).alias("_card"), F.col("card_id").alias("_c"),
        F.col("client_id").alias("_u"), "_expires",
        (F.col("_listed").isNotNull() & has_client & F.col("_owner").isNull()).cast("int").alias("owner_mismatch"),
        (has_client & F.col("_known").isNull()).cast("int").alias("unknown_client"))


def transaction_anomaly_scores(latest: DataFrame, clean_cards: DataFrame,
                               users: DataFrame) -> DataFrame:
    """Score every purchase (latest version per id) for how unusual it is for its card.

    All that concerns a card and its user is put together before it meets the purchases, so these
    are shuffled three times: with their merchant, their place, and their card and client.
    """
    rows = latest.select(
        "id", "client_id", "card_id", "date", parse_amount("amount").alias("amount"),
        F.coalesce("card_id", F.lit(NO_KEY)).alias("_card"),
        F.coalesce("merchant_id", F.lit(NO_KEY)).alias("_merchant"),
        F.coalesce("merchant_state", F.lit("")).alias("_state"))
    merchants, merchant_kinds = _counts(rows, "_merchant", "_at_merchant")
    states, state_kinds = _counts(rows, "_state", "_in_state")
    cards = (_card_habits(rows).join(merchant_kinds, "_card").join(state_kinds, "_card")
             .join(_card_users(rows, clean_cards, users), "_card").drop("_card"))
    scored = (rows.join(merchants, ["_card", "_merchant"]).drop("_merchant")
              .join(states, ["_card", "_state"]).drop("_state", "_card")
              .join(cards, F.col("card_id").eqNullSafe(F.col("_c")) & F.col("client_id").eqNullSafe(F.col("_u"))))
    x = F.log1p(F.abs(F.col("amount").cast("double")))
    in_hour = F.get("_by_hour", F.coalesce(F.hour("date"), F.lit(HOURS)))
    hour_kinds = F.size(F.filter("_by_hour", lambda n: n > 0))
    expired = (calendar_date("date") > F.col("_expires")).cast("int")
    out = scored.select(
        "id", "card_id", "client_id", "amount", ((x - F.col("_mu")) / F.col("_sd")).alias("amount_z"),
        _surprise(F.col("_at_merchant"), F.col("_at_merchant_kinds")).alias("merchant_surprise"),
        _surprise(in_hour, hour_kinds).alias("hour_surprise"),
        _surprise(F.col("_in_state"), F.col("_in_state_kinds")).alias("place_surprise"),
        F.coalesce(expired, F.lit(0)).alias("expired_card"), "owner_mismatch", "unknown_client")
    score = (F.coalesce(F.abs("amount_z"), F.lit(0.0)) + F.col("merchant_surprise")
             + F.col("hour_surprise") + F.col("place_surprise")
             + FLAG_WEIGHT * (F.col("expired_card") + F.col("owner_mismatch")
                              + F.col("unknown_client")))
    return out.withColumn("score", score)
