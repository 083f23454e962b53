"""Connected components, and the customer codes they group.

The components come from alternating two rewrites of the edge list until it
no longer changes.  The first hangs every larger neighbour of a node under
the node's smallest neighbour; the second does the same for the smaller ones.
Both keep the components, neither adds edges, and a chain of n nodes shrinks
to a star in a number of steps that grows with log n.  Each step is grouped
minimums and joins on node ids, so a node with very many neighbours is
aggregated map-side and its join partition may be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profitlake.session import ensure_checkpoint_dir


def _hang(edges: DataFrame, node: str, other: str) -> DataFrame:
    """Each edge with ``low``, the smallest neighbour of its ``node``."""
    low = edges.groupBy(node).agg(F.min(other).alias("low"))
    return edges.join(low, node)


def _signature(edges: DataFrame) -> tuple:
    code = F.xxhash64("u", "v")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(code),
                           F.sum(code.bitwiseAND(0xFFFFFFFF))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): every node of a link with the smallest node it reaches.

    Links may repeat, run either way or join a node to itself; links with a
    NULL end are ignored.  Nodes without a link to another node are left out.
    The loop ends only when a step changes nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .distinct().checkpoint())
    before, now = None, _signature(edges)
    while now[0] and now != before:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (_hang(both, "u", "v").where(F.col("v") > F.col("u"))
                  .select(F.col("v").alias("u"), F.least("u", "low").alias("v")).distinct())
        hung = _hang(larger, "u", "v")
        edges = (hung.select("u", F.col("low").alias("v"))
                 .unionByName(hung.where(F.col("v") != F.col("low"))
                              .select(F.col("v").alias("u"), F.col("low").alias("v")))
                 .distinct().checkpoint())
        before, now = now, _signature(edges)
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .unionByName(edges.select(F.col("v").alias("node"),
                                      F.col("v").alias("component")).distinct()))


def customer_identity_clusters(staged: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customer codes grouped by shared normalized names.

    Nodes are codes seen with a non-NULL name in staging or the customer
    dimension; two codes link when their names normalize alike.  Each code
    gets the smallest code of its component and the component's size.
    """
    from profitlake.functions.names import normalized_name

    codes = (staged.select("cust_code", "customer_name")
             .unionByName(dim_customer.select("cust_code", "customer_name"))
             .where(F.col("cust_code").isNotNull() & F.col("customer_name").isNotNull())
             .distinct()
             .select("cust_code", normalized_name(F.col("customer_name")).alias("name_key"))
             .distinct())
    first = codes.groupBy("name_key").agg(F.min("cust_code").alias("first_code"))
    found = connected_components(codes.join(first, "name_key"), "cust_code", "first_code")
    clusters = (codes.select("cust_code").distinct()
                .join(found.withColumnRenamed("node", "cust_code"), "cust_code", "left")
                .select("cust_code", F.coalesce("component", "cust_code").alias("cluster_id")))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("cust_code", "cluster_id", "cluster_size")
