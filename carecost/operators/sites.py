"""Practice sites: connected components of providers linked by shared locations.

Providers and locations form a bipartite graph (a provider bills from a location). Labels
start as each provider's own id and are propagated as minima: a location takes the least
label of its providers, a provider the least label of its locations, and then each label
jumps to its own label's label. This repeats until no label changes; the final label is the
least provider id of the component.

Every step is a join plus a grouped minimum, so hot locations are combined map-side, and the
edge and label tables are checkpointed to the session's checkpoint folder so the lineage
stays short and a lost executor only costs the current step. No pair of providers is ever
formed, so a location shared by millions of providers costs one row per provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.schema import NPI, STREET, ZIP
from carecost.session import checkpoint_dir


def provider_locations(rows: DataFrame) -> DataFrame:
    """Distinct (provider, location) edges; a location is the exact street text and ZIP."""
    return (rows.select(F.col(NPI).alias("node"), F.struct(F.col(STREET), F.col(ZIP)).alias("loc"))
                .where(F.col("loc").isNotNull()).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component labels for a bipartite edge table (``node`` long, ``loc`` any type).

    Returns ``node`` and ``label`` (the least node of its component). Labels only ever
    fall, so the rounds end when none changes.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    edges = edges.checkpoint()
    labels = edges.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        loc_label = (edges.join(labels, "node").groupBy("loc").agg(F.min("label").alias("loc_label")))
        spread = (edges.join(loc_label, "loc").groupBy("node").agg(F.min("loc_label").alias("label")))
        parent = spread.select(F.col("node").alias("label"), F.col("label").alias("parent"))
        jumped = (spread.join(parent, "label", "left")
                        .select("node", F.least("label", F.coalesce("parent", "label")).alias("label")))
        new_labels = jumped.checkpoint()
        changed = (new_labels.join(labels.withColumnRenamed("label", "old"), "node")
                             .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new_labels
        if changed == 0:
            return labels


def provider_sites(rows: DataFrame) -> DataFrame:
    """One row per provider: its site (least NPI of its component) and the site's size."""
    labels = connected_components(provider_locations(rows))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("site_size"))
    return (labels.join(sizes, "label")
                  .select(F.col("node").alias(NPI), F.col("label").alias("site_id"), "site_size"))
