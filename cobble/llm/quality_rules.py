"""Document quality from a sparse ensemble of rules over text statistics.

Trees grown on labelled documents give their paths as rules, each a conjunction
of comparisons. A logistic model with an L1 penalty keeps the few rules that
matter, and those become one column expression that scores any number of texts.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cobble.llm.texts import held_out
from cobble.sources.tables import read_table

# Labelled documents to learn from: the first by hash of their id.
MAX_LABELLED = 20_000
TREES, DEPTH, PENALTY = 16, 3, 0.0005
PASS_SCORE = 0.3


def bound(value: Column, result) -> Column:
    """``result`` of a variable that holds ``value``.

    The optimizer copies a column's expression to each place that names it when
    it moves a filter ahead; a variable is computed once wherever it goes.
    """
    return F.transform(F.array(value), result)[0]


def statistics(text: Column) -> Column:
    """Statistics of a text as a struct; an empty or NULL text has 0 for each share of characters."""
    text = F.coalesce(text, F.lit(""))
    parts = F.struct(text.alias("text"), F.length(text).alias("length"), F.split(text, " ").alias("words"), F.split(text, "\n").alias("lines"))

    def measured(t):
        share = lambda chars: (t["length"] - F.length(F.translate(t["text"], chars, ""))) / F.greatest(t["length"], F.lit(1))
        return F.struct(
            t["length"].cast("double").alias("length"),
            share("#*$%&|<>{}\\^~@=").alias("symbols"),
            share("!?").alias("shouts"),
            share("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("capitals"),
            share("0123456789").alias("digits"),
            (F.size(F.array_distinct(t["words"])) / F.size(t["words"])).alias("new_words"),
            (F.size(F.array_distinct(t["lines"])) / F.size(t["lines"])).alias("new_lines"),
            (t["length"] / F.size(t["words"])).alias("word_length"),
        )

    return bound(parts, measured)


def tree_rules(trees: str, names: list[str]) -> list[tuple[str, ...]]:
    """Every path from a root to a node, from the printed form of tree models, as sorted comparisons."""
    rules, path = {}, []
    for depth, feature, sign, value in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", trees, re.M):
        while path and path[-1][0] >= len(depth):
            path.pop()
        path.append((len(depth), f"{names[int(feature)]} {sign} {float(value)!r}D"))
        rules[tuple(sorted({c for _, c in path}))] = None
    return list(rules)


class RuleModel:
    """Weighted rules; ``probability`` compiles them into a column expression."""

    def __init__(self, intercept: float, rules: list[tuple[float, str]]):
        self.intercept, self.rules = intercept, rules

    def probability(self, text: Column) -> Column:
        """How likely a text has label 1 (0 to 1), NULL and empty texts included."""
        def total(stats):
            # Each comparison reads "name sign number".
            holds = lambda rule: reduce(lambda a, b: a & b, (compared(stats, *c.split()) for c in rule.split(" and ")))
            return reduce(lambda a, b: a + b, (F.when(holds(r), w).otherwise(0.0) for w, r in self.rules), F.lit(self.intercept))

        return 1 / (1 + F.exp(-bound(statistics(text), total)))

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with ``score``, in place of any column of that name; no row is lost or added."""
        return docs.withColumn("score", self.probability(F.col(text_col)))


def compared(stats: Column, name: str, sign: str, number: str) -> Column:
    """One comparison of a rule as a column expression."""
    value = float(number.rstrip("D"))
    return stats[name] <= value if sign == "<=" else stats[name] > value


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
        max_labelled: int = MAX_LABELLED) -> RuleModel:
    """Learn rules from the texts of ``docs`` whose ids ``labels`` marks 0 or 1.

    Rows without id or label are left out; of repeated ids the smallest label
    counts. At most ``max_labelled`` documents are used. With one kind of label
    or none, every text gets the same score.
    """
    marked = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.min(label_col).cast("double").alias("label"))
    chosen = marked.orderBy(F.xxhash64(id_col), id_col).limit(max_labelled)
    known = (docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
             .select("label", statistics(F.col("text")).alias("stats")).select("label", "stats.*").repartition(8).cache())
    stats = known.columns[1:]
    counts = {r["label"]: r["n"] for r in known.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        known.unpersist()
        return RuleModel(3.0 if 1.0 in counts else -3.0 if 0.0 in counts else 0.0, [])
    features = VectorAssembler(inputCols=stats, outputCol="features")
    trees = RandomForestClassifier(labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=7).fit(features.transform(known))
    rules = [" and ".join(r) for r in tree_rules(trees.toDebugString, stats)]
    # Documents under the same rules are alike to the model, which leaves few rows.
    alike = (known.select("label", F.array(*(F.expr(f"cast({r} as byte)") for r in rules)).alias("held"))
             .groupBy("held").agg(F.count("*").alias("n"), F.sum("label").alias("good")).toPandas())
    known.unpersist()
    intercept, weights = lasso(np.array(alike["held"].tolist(), np.float64), alike["n"].to_numpy(), alike["good"].to_numpy())
    return RuleModel(intercept, [(float(w), r) for w, r in zip(weights, rules) if w])


def lasso(held: np.ndarray, n: np.ndarray, good: np.ndarray, penalty: float = PENALTY, rounds: int = 1000) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic model with an L1 penalty, by accelerated proximal gradients.

    ``held`` has a row for each kind of document and a column for each rule;
    ``good`` of the ``n`` documents of a kind have label 1. Of rules that hold
    for the same documents only the first can get a weight.
    """
    first = np.sort(np.unique(held, axis=1, return_index=True)[1])
    x = np.column_stack([np.ones(len(held)), held[:, first]])
    step = 4 * n.sum() / np.linalg.eigvalsh(x.T @ (x * n[:, None]))[-1]
    w = ahead = np.zeros(x.shape[1])
    pace = 1.0
    for _ in range(rounds):
        new = ahead - step * (x.T @ (n / (1 + np.exp(-x @ ahead)) - good)) / n.sum()
        new[1:] = np.sign(new[1:]) * np.maximum(np.abs(new[1:]) - step * penalty, 0)
        faster = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, w, pace = new + (pace - 1) / faster * (new - w), new, faster
    weights = np.zeros(held.shape[1])
    weights[first] = w[1:]
    return float(w[0]), weights


def train_documents(spark: SparkSession, sf_dir: str) -> RuleModel:
    """The model of the labelled documents outside the held-out fifth."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out(F.col("doc_id"), 5, 0))
    return fit(read_table(spark, sf_dir, "documents"), labels)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document and whether it passes."""
    scored = train_documents(spark, sf_dir).score(read_table(spark, sf_dir, "documents"))
    return scored.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= PASS_SCORE).cast("int").alias("predicted"))
