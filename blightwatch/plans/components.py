"""Connected components of a graph of links, by repeated joins and minimum aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blightwatch.plans.output import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    ``links`` has two columns of one sortable type, ``a`` and ``b``.  Each round points every node to the
    smallest label among its own and its neighbours', then follows that label one step further, so chains
    halve in length.  A hub with very many links costs no task its whole neighbourhood: labels are
    combined before the shuffle.  Each round is written to the shared folder; only the number of
    changed labels reaches the driver.  Nodes without links do not appear.
    """
    links = links.where("a <> b")
    both = stored(spark, links.union(links.select("b", "a")).toDF("a", "b").distinct(), "links")
    labels = stored(spark, both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        heard = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("heard"))
        nearer = labels.join(heard, "node").select("node", F.col("component").alias("old"), F.least("component", "heard").alias("near"))
        onward = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        step = stored(spark, nearer.join(onward, "near").select("node", "old", F.least("near", "far").alias("component")), "labels")
        changed = step.where("component <> old").limit(1).count()
        labels = step.select("node", "component")
        if not changed:
            return labels
