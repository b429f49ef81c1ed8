"""Distributed connected components over an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notegauge.llm.tasks import materialize_and_free_shuffle
from notegauge.operators.joins import lookup


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each document to its component's minimum id, given edges to a smaller ``parent``.

    The minimum itself has no output row. Each iteration redirects the edge from ``doc_id`` to its
    smallest parent to the grandparent (pointer jumping), and moves its other edges to the parents
    of both endpoints. This halves path lengths, so the number of iterations is logarithmic.
    ``lookup`` salts the join keys of high-degree parents to handle skew.
    """
    while True:
        parents = materialize_and_free_shuffle(
            edges.groupBy("doc_id").agg(F.min("parent").alias("smallest"))
        )
        joined = lookup(edges, parents.toDF("parent", "grandparent"), "parent")
        joined = lookup(joined, parents, "doc_id", skewed_like=edges)
        source = F.when(F.col("parent") == F.col("smallest"), F.col("doc_id"))
        endpoints = source.otherwise(F.col("smallest")), F.coalesce(
            "grandparent", "parent"
        )
        is_changed = (F.col("parent") != F.col("smallest")) | F.col(
            "grandparent"
        ).isNotNull()
        edges = materialize_and_free_shuffle(
            joined.select(
                F.greatest(*endpoints).alias("doc_id"),
                F.least(*endpoints).alias("parent"),
                is_changed.alias("moved"),
            ).where("doc_id != parent")
        )
        if edges.where("moved").isEmpty():
            return parents.toDF("doc_id", "parent")
        edges = edges.drop("moved")
