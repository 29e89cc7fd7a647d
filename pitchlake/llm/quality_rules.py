"""Quality filtering by weak supervision, with built-in expressions only.

Simple rules look at a text's statistics and vote good or bad, or abstain. No rule is
trusted by itself. Expectation maximisation over the votes of the whole corpus
estimates how often each rule says bad on good and on bad texts, without any labels,
and each text gets the probability that it is good given its votes. Texts that fail the
fixed base limits are never kept.

The corpus enters the estimate as counts of vote patterns, at most 3 ** len(RULES).

Defined results: a null or empty text has no words and fails the base limits; repeated
rows are judged alike; an empty table gives no rows; columns other than doc_id and text
are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pitchlake.llm.tables import documents, staged
from pitchlake.llm.text_statistics import share, text_statistics
from pitchlake.session import RunFolder

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEEP_PROBABILITY = 0.5


# Each rule looks at the share of one statistic in another: up to the first limit it votes
# good, and from the second one bad.
RULES: dict[str, tuple[str, str, float, float]] = {
    "symbols": ("n_symbols", "n_words", 0.05, 0.25),
    "capitals": ("n_capitals", "word_chars", 0.15, 0.40),
    "repeats": ("n_repeat_words", "n_words", 0.25, 0.50),
    "marked_words": ("n_marked_words", "n_words", 0.10, 0.30),
    "repeated_lines": ("n_dup_lines", "n_words", 0.01, 0.05),
}


def votes() -> list[Column]:
    """One column per rule: 1 for bad, 0 for good, null for no vote."""
    return [
        F.when(share(part, whole) <= good, 0).when(share(part, whole) >= bad, 1).alias(name)
        for name, (part, whole, good, bad) in RULES.items()
    ]


def estimate_rules(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 50) -> tuple[float, list[tuple[float, float]]]:
    """Share of bad texts, and per rule how often it says bad on (good, bad) texts.

    ``patterns`` are vote patterns with the number of texts that have them.
    """
    bad, rates = 0.2, [(0.1, 0.6)] * len(RULES)
    for _ in range(rounds):
        # Each rate starts from a few imagined texts, so that none becomes 0 or 1.
        total, bad_total = 2.0, 1.0
        sums = [[[0.1, 1.0], [0.6, 1.0]] for _ in rates]
        for pattern, n in patterns:
            p = n * bad_probability(pattern, bad, rates)
            total, bad_total = total + n, bad_total + p
            for vote, rule in zip(pattern, sums):
                if vote is not None:
                    for side, weight in zip(rule, (n - p, p)):
                        side[0] += weight * vote
                        side[1] += weight
        bad = bad_total / total
        rates = [tuple(said / all_ for said, all_ in rule) for rule in sums]
    return bad, rates


def evidence(vote: int, on_good: float, on_bad: float) -> float:
    """How much a vote speaks for bad, as a logarithm of odds."""
    return math.log(on_bad / on_good) if vote else math.log((1 - on_bad) / (1 - on_good))


def bad_probability(pattern: tuple[int | None, ...], bad: float, rates: list[tuple[float, float]]) -> float:
    odds = math.log(bad / (1 - bad)) + sum(evidence(v, *r) for v, r in zip(pattern, rates) if v is not None)
    return 1 / (1 + math.exp(-odds))


def judge(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Statistics of each document, the probability that it is good, and whether it is kept."""
    stats = staged(spark, text_statistics(docs), RunFolder(spark, "quality-rules"), "statistics")
    counts = stats.select(*votes()).groupBy(*RULES).count().collect()  # at most 3 ** len(RULES) rows
    bad, rates = estimate_rules([(tuple(row)[:-1], row["count"]) for row in counts])

    odds = F.lit(math.log(bad / (1 - bad)))
    for vote, rate in zip(votes(), rates):
        odds = odds + F.when(vote == 1, evidence(1, *rate)).when(vote == 0, evidence(0, *rate)).otherwise(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = stats.withColumns({"good_probability": 1 / (1 + F.exp(odds)), "base_failed": failed})
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("good_probability") >= KEEP_PROBABILITY))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the quality of the whole documents table by weakly supervised rules."""
    return judge(spark, documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "good_probability"
    )
