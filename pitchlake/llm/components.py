"""Connected components of a graph given as a DataFrame of edges."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, functions as F

from pitchlake.llm.tables import staged
from pitchlake.session import RunFolder


def connected_components(spark: SparkSession, edges: DataFrame, folder: RunFolder, name: str) -> DataFrame:
    """Map every vertex of ``edges`` (a, b) to the smallest vertex it is connected with: (vertex, root).

    In each round every vertex moves to its smallest neighbour, if that is smaller,
    and the edges move along. A component shrinks until only its smallest vertex is
    left. With vertices numbered at random, a few rounds are enough. Each round is
    written to the shared folder, so no plan grows with the number of rounds.
    """
    edges = edges.where("a != b")
    edges = staged(spark, edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), folder, f"{name}-edges")
    roots = None
    for n in count():
        moves = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        moves = staged(spark, moves, folder, f"{name}-moves-{n}")
        if roots is None:
            roots = moves.select(F.col("a").alias("vertex"), F.col("to").alias("root"))
        else:
            moved = roots.join(moves, roots["root"] == moves["a"], "left")
            roots = moved.select("vertex", F.coalesce("to", "root").alias("root"))
            roots = staged(spark, roots, folder, f"{name}-roots-{n}")
        ends = moves.select(F.col("a").alias("b"), F.col("to").alias("b_to"))
        moved = edges.join(moves, "a").join(ends, "b")
        edges = moved.select(F.col("to").alias("a"), F.col("b_to").alias("b")).where("a != b").distinct()
        edges = staged(spark, edges, folder, f"{name}-edges-{n}")
        if edges.isEmpty():
            return roots
