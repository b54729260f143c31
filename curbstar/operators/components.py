"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration relabels a node as its neighbour with the smallest hash, including the node itself. This shrinks the
graph by a constant factor on average, so the number of iterations is logarithmic even for one long chain,
and every iteration is cheaper than the previous one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from curbstar.operators.joins import lookup_join
from curbstar.storage.locations import Location
from curbstar.storage.scratch import materialize, temporary_folder


def connected_components(
    edge_list: DataFrame, output_dir: Location | None = None
) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component`` ID (the smallest node) and the component's ``size``.

    ``edge_list`` must have two non-null columns of the same orderable type. Edge direction and duplicates are ignored.
    The result is materialized, under ``output_dir`` if given, so it can serve as the lookup side of a join.
    """
    with temporary_folder(edge_list.sparkSession) as scratch:
        edges = materialize(_normalize_edges(edge_list.toDF("a", "b")), scratch)
        mappings = []
        while not mappings or not edges.isEmpty():
            mapping = materialize(_elect_leaders(edges, seed=len(mappings)), scratch)
            edges = materialize(
                _normalize_edges(
                    _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
                ),
                scratch,
            )
            mappings.append(mapping)

        labels = mappings.pop()
        while mappings:
            labels = materialize(
                _relabel_nodes(mappings.pop(), "leader", labels), scratch
            )
        components = labels.groupBy("leader").agg(
            F.min("node").alias("component"), count("*").alias("size")
        )
        return materialize(
            lookup_join(labels, materialize(components, scratch), ["leader"]).drop(
                "leader"
            ),
            output_dir,
        )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    ranked = (
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in "ab"
    )
    candidates = edges.select(
        least(*ranked).alias("offer"), explode(array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders, leaving unmapped nodes unchanged."""
    lookup = mapping.select(col("node").alias(column), col("leader").alias("_new"))
    relabelled = lookup_join(df, lookup, [column], "left").withColumn(
        column, coalesce("_new", column)
    )
    return relabelled.select(*df.columns)
