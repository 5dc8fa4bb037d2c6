"""Evaluation metrics computed as aggregations over scored rows.

Counts-based metrics (confusion counts, accuracy, class-weighted F1, log loss)
are one aggregation pass. The area under the ROC curve uses MLlib's binary
metrics without down-sampling: scores are grouped per distinct value and
sorted in a distributed way, so tied scores count one half, exactly like the
rank formula.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def confusion_counts(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: rows, tp, tn, fp, fn for 0/1 labels and predictions."""
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    return scored.agg(F.count("*").alias("rows"),
                      F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 0)).alias("tn"),
                      F.count_if((y == 0) & (p == 1)).alias("fp"), F.count_if((y == 1) & (p == 0)).alias("fn"))


def accuracy_expr(rows="rows", tp="tp", tn="tn") -> Column:
    return F.try_divide(F.col(tp) + F.col(tn), F.col(rows).cast("double"))


def weighted_f1_expr(rows="rows", tp="tp", tn="tn", fp="fp", fn="fn") -> Column:
    """Per-class F1 (0 when undefined) weighted by each class's share of labels."""
    def f1(t, falsep, falsen):
        denom = 2 * F.col(t) + F.col(falsep) + F.col(falsen)
        return F.when(denom > 0, 2 * F.col(t) / denom.cast("double")).otherwise(F.lit(0.0))
    pos = F.col(tp) + F.col(fn)
    neg = F.col(tn) + F.col(fp)
    # For class 0 the roles swap: its true positives are tn, its false positives fn.
    return F.try_divide(f1(tp, fp, fn) * pos + f1(tn, fn, fp) * neg, F.col(rows).cast("double"))


def roc_auc(scored: DataFrame, label: str, score: str) -> float | None:
    """Area under the ROC curve of ``score`` (a double or a probability vector,
    whose second entry is used) against 0/1 ``label``; ties count one half.
    None when either class is missing."""
    counts = scored.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).first()
    if not counts[0] or not counts[1]:
        return None
    ev = BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=score, metricName="areaUnderROC",
                                       numBins=0)
    return float(ev.evaluate(scored.select(F.col(label).cast("double").alias(label), score)))


def roc_auc_by(scored: DataFrame, groups: list[str], label: str, score: str) -> DataFrame:
    """``(groups..., auc)``: the same area for each group, from the counts of each distinct score.

    Each positive row counts the negative ones scored lower, and half of those scored alike.
    """
    counts = scored.groupBy(*groups, score).agg(F.count_if(F.col(label) == 1).alias("p"), F.count_if(F.col(label) == 0).alias("n"))
    lower = F.sum("n").over(Window.partitionBy(*groups).orderBy(score)) - F.col("n") / 2
    won = counts.withColumn("won", F.col("p") * lower).groupBy(*groups).agg(F.sum("won").alias("won"), F.sum("p").alias("p"), F.sum("n").alias("n"))
    return won.select(*groups, F.try_divide("won", F.col("p") * F.col("n")).alias("auc"))


def regression_summary(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row: rows, RMSE and R squared around the rows' own mean label."""
    err = F.col(label) - F.col(prediction)
    agg = scored.agg(F.count("*").alias("rows"), F.sum(err * err).alias("sse"),
                     F.var_pop(label).alias("vy"))
    sst = F.col("vy") * F.col("rows")
    return agg.select("rows", F.sqrt(F.try_divide(F.col("sse"), F.col("rows").cast("double"))).alias("rmse"),
                      (F.lit(1.0) - F.try_divide(F.col("sse"), sst)).alias("r2"))
