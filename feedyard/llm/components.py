"""Connected components of a graph of any size, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.columns import join_group_facts
from feedyard.session import fresh_dir


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected(edges: DataFrame) -> DataFrame:
    """Give every vertex of ``edges`` (``a``, ``b``: bigint) its component: rows of (``vertex``, ``component``).

    In each round every vertex moves to the smallest vertex among itself and its neighbours, and edges
    follow, until no edge is left.  Vertices should be numbered by a hash: then a round leaves a fraction
    of them, and a vertex with very many neighbours takes them in at once.  Every round is stored, so lost
    executors cost no more than their own share of it.
    """
    edges = _stored(edges.where("a <> b").distinct(), "edges")
    found = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves = _stored(
            both.groupBy(F.col("a").alias("vertex")).agg(F.min("b").alias("to"), F.count("*").alias("degree")).select(
                "vertex", F.least("vertex", "to").alias("to"), "degree"
            ),
            "moves",
        )
        moved = edges
        for end in ("a", "b"):
            moved = join_group_facts(moved, moves.withColumnRenamed("vertex", end), [end], "degree", {"a": "b", "b": "a"}[end])
            moved = moved.drop(end, "degree").withColumnRenamed("to", end)
        edges = _stored(moved.where("a <> b").distinct(), "edges")
        step = moves.select("vertex", F.col("to").alias("component"))
        if found is not None:
            # Vertices that were moved here before move on together.
            sizes = found.groupBy("component").count()
            onward = _stored(
                sizes.join(step.withColumnRenamed("component", "to"), F.col("component") == F.col("vertex")).select(
                    "component", "to", "count"
                ),
                "onward",
            )
            earlier = join_group_facts(found, onward, ["component"], "count", "vertex")
            found = _stored(earlier.select("vertex", F.coalesce("to", "component").alias("component")), "components")
        else:
            found = step
    return found if found is not None else edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
