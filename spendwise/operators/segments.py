"""Client segmentation with k-means on spend, frequency, recency, age and income.

Features are built with DataFrame aggregations, missing values imputed with
column means, scaled to unit variance, and clustered with Spark ML's
distributed k-means (k-means|| initialisation); no client is dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwise.functions.calendar import days_since

SEGMENTS = 5
SEED = 42
FEATURES = ["monetary", "frequency", "recency_days", "current_age", "yearly_income"]


def client_features(tx: DataFrame, users: DataFrame, as_of: dt.date) -> DataFrame:
    """Per client with purchases: net spend, purchases, days since last purchase, age, income."""
    per = (tx.where(F.col("client_id").isNotNull()).groupBy("client_id")
           .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("monetary"),
                F.count("id").cast("double").alias("frequency"),
                F.max("date").alias("_last"))
           .withColumn("recency_days", days_since("_last", as_of).cast("double"))
           .drop("_last"))
    people = (users.groupBy(F.col("id").alias("client_id"))
              .agg(F.max("current_age").cast("double").alias("current_age"),
                   F.max("yearly_income").cast("double").alias("yearly_income")))
    return per.join(people, "client_id", "left")


def client_segments_kmeans(tx: DataFrame, users: DataFrame, as_of: dt.date,
                           k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """Assign every client with purchases to one of ``k`` segments."""
    feats = client_features(tx, users, as_of)
    out_cols = ["client_id", F.lit(None).cast("int").alias("segment"), *FEATURES]
    if feats.limit(1).count() == 0:
        return feats.select(*out_cols)
    # A feature that no client has says nothing about them and stays out of the fit.
    present = feats.agg(*(F.count(c).alias(c) for c in FEATURES)).first()
    used = [c for c in FEATURES if present[c]]
    imputed = [f"_{c}" for c in used]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=used, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="_raw", handleInvalid="keep"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True, withStd=True),
        KMeans(featuresCol="_scaled", predictionCol="segment", k=k, seed=seed),
    ])
    model = pipeline.fit(feats)
    return model.transform(feats).select(
        "client_id", F.col("segment").cast("int").alias("segment"), *FEATURES)
