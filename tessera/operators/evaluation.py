"""Evaluation of predictions: accuracy, confusion counts, per-class precision/recall, ROC, errors.

Each is one or two aggregates over a prediction table, whatever its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.sampling import running_totals


def accuracy(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rows, correct rows and their share (any number of classes)."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(F.col(label) == F.col(prediction)).alias("correct")) \
        .withColumn("accuracy", F.col("correct") / F.col("rows"))


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows per (actual, predicted) pair that occurs."""
    return df.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")) \
        .agg(F.count(F.lit(1)).alias("count"))


def precision_recall(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Per class (as actual or predicted): support, precision (null if never predicted), recall."""
    both = df.select(F.explode(F.array(
        F.struct(F.col(label).alias("cls"), F.lit(1).alias("a"), F.lit(0).alias("p"),
                 (F.col(label) == F.col(prediction)).cast("int").alias("hit")),
        F.struct(F.col(prediction).alias("cls"), F.lit(0).alias("a"), F.lit(1).alias("p"), F.lit(0).alias("hit")),
    )).alias("e")).select("e.*")
    agg = both.groupBy("cls").agg(F.sum("a").alias("support"), F.sum("p").alias("predicted"), F.sum("hit").alias("correct"))
    return agg.select(F.col("cls").alias("class"), F.col("support").cast("long"),
                      F.when(F.col("predicted") > 0, F.col("correct") / F.col("predicted")).alias("precision"),
                      F.when(F.col("support") > 0, F.col("correct") / F.col("support")).alias("recall"))


def roc_curve(df: DataFrame, positive: str, score: str) -> DataFrame:
    """TPR and FPR of 'score >= threshold' at every distinct score (running sums by score range)."""
    per = df.groupBy(F.col(score).alias("threshold")).agg(F.count_if(F.col(positive)).alias("pos"),
                                                          F.count_if(~F.col(positive)).alias("neg"))
    totals = df.agg(F.count_if(F.col(positive)).alias("P"), F.count_if(~F.col(positive)).alias("N"))
    p = totals.select("P").scalar()
    n = totals.select("N").scalar()
    cum = running_totals(per, "threshold", ["pos", "neg"], descending=True)
    return cum.select("threshold", F.when(p > 0, F.col("pos_cum") / p).alias("tpr"),
                      F.when(n > 0, F.col("neg_cum") / n).alias("fpr"))


def regression_metrics(df: DataFrame, target: str, prediction: str, by=()) -> DataFrame:
    """Rows, MSE and RMSE of target - prediction, overall or per group."""
    r = F.col(target) - F.col(prediction)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), F.avg(r * r).alias("mse")) \
        .withColumn("rmse", F.sqrt("mse"))
