"""Quality classifier as a sparse ensemble of rules.

Boosted trees are fitted to statistics of labelled texts. Every path in a tree is a rule:
a conjunction of limits on statistics. A logistic regression with an absolute-value
penalty gives each rule a weight, most of them zero. The rules that are left become one
Spark column expression, so scoring needs no model object and no Python.

Labels are learnt only from documents that are not held out, and only the text's
statistics enter a score. The fit uses at most ``TRAINING_ROWS`` labelled texts, those
with the smallest hash of their doc_id.

Defined results: a null or empty text is scored by its statistics, all zero; repeated rows
get equal scores; where the labels hold one class or none, every score is that class's
smoothed share; an empty table gives no rows; columns other than doc_id and text are
ignored, or kept by ``drop_rejected``.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pitchlake.llm.tables import documents, staged
from pitchlake.llm.text_statistics import share, text_statistics
from pitchlake.session import RunFolder

TRAINING_ROWS = 20_000
ACCEPT_SCORE = 0.3
FOLDS = 5


# Each feature is the share of one statistic in another.
FEATURES: dict[str, tuple[str, str]] = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "repeats": ("n_repeat_words", "n_words"),
    "distinct_words": ("n_distinct_words", "n_words"),
    "marked_words": ("n_marked_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_words"),
}

_SPLIT = re.compile(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


@dataclass(frozen=True)
class Rule:
    """Limits on features, all of which must hold: (feature, "<=" or ">", value)."""

    limits: frozenset[tuple[str, str, float]]

    def column(self) -> Column:
        met = F.lit(True)
        for name, sign, value in sorted(self.limits):
            met = met & ((F.col(name) <= value) if sign == "<=" else (F.col(name) > value))
        return met.cast("double")


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """The rules of a tree, one for each node below the root, from Spark's description of the tree."""
    rules, path = set(), []
    for line in description.splitlines():
        if split := _SPLIT.match(line):
            depth = len(split[1])
            path = [step for step in path if step[0] < depth] + [(depth, (names[int(split[2])], split[3], float(split[4])))]
            rules.add(Rule(frozenset(limit for _, limit in path)))
    return rules


def held_out(doc_id: Column) -> Column:
    """Every fifth document by the CRC-32 of its doc_id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % FOLDS == 0


def fit_score(statistics: DataFrame, labels: DataFrame) -> Column:
    """Learn from ``labels`` (doc_id, quality) and return the score as an expression of ``FEATURES``."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    sample = statistics.join(known.dropDuplicates(["doc_id"]), "doc_id").orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS)
    sample = sample.select(F.col("quality").cast("double").alias("label"), *(share(*f).alias(n) for n, f in FEATURES.items()))
    sample = sample.repartition(6).cache()
    counts = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(counts) < 2:
        return F.lit((counts.get(1.0, 0) + 1.0) / (sum(counts.values()) + 2.0))

    names = list(FEATURES)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
    trees = GBTClassifier(maxDepth=3, maxIter=6, stepSize=0.5, seed=7).fit(vectors).trees
    rules = sorted(set().union(*(tree_rules(t.toDebugString, names) for t in trees)), key=lambda r: sorted(r.limits))

    met = sample.select("label", *(r.column().alias(f"rule{n}") for n, r in enumerate(rules)))
    met = VectorAssembler(inputCols=met.columns[1:], outputCol="features").transform(met)
    # Both classes weigh the same, whatever their sizes.
    weight = F.when(F.col("label") == 1, 0.5 / counts[1.0]).otherwise(0.5 / counts[0.0]) * sum(counts.values())
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=0.002, maxIter=50, weightCol="weight").fit(met.withColumn("weight", weight))
    sample.unpersist()

    odds = F.lit(float(fitted.intercept))
    for rule, factor in zip(rules, fitted.coefficients.toArray().tolist()):
        if not math.isclose(factor, 0.0, abs_tol=1e-9):
            odds = odds + rule.column() * factor
    return 1 / (1 + F.exp(-odds))


def score_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted quality of every document."""
    statistics = staged(spark, text_statistics(docs), RunFolder(spark, "rule-ensemble"), "statistics")
    score = fit_score(statistics, labels)
    features = statistics.select("doc_id", *(share(*f).alias(n) for n, f in FEATURES.items()))
    scored = features.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_SCORE).cast("int"))


def read_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")


def drop_rejected(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier rejects, all columns kept.

    A doc_id that stands for several rows is dropped only if all of them are rejected;
    rows without a doc_id stay.

    Rows are stored with the statistics of their texts, so each is judged where it lies. Only
    rejected rows whose doc_id stands for an accepted one as well are looked up.
    """
    folder = RunFolder(spark, "rule-ensemble")
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    stored = staged(spark, text_statistics(rows, keep=["row"]), folder, "rows")
    accepted = fit_score(stored.drop("row"), labels) >= ACCEPT_SCORE
    features = stored.select("doc_id", "row", *(share(*f).alias(n) for n, f in FEATURES.items()))
    judged = features.select("doc_id", "row", accepted.alias("accepted"))
    verdicts = judged.groupBy("doc_id").agg(F.max("accepted").alias("best"), F.min("accepted").alias("worst"))
    mixed = staged(spark, verdicts.where("best AND NOT worst").select("doc_id"), folder, "mixed")
    rescued = judged.where(~F.col("accepted")).join(mixed, "doc_id", "left_semi")
    kept = judged.where(F.col("accepted") | F.col("doc_id").isNull())
    return kept.select("row.*").unionByName(rescued.select("row.*"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from the labels table and score the whole documents table."""
    return score_documents(spark, documents(spark, tables_dir), read_labels(spark, tables_dir))
