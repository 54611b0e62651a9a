"""Entity resolution for holder codes that belong to the same party."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit

from tallyhouse.functions.text import blank_to_null, padded_id
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.sources.scratch import materialize


def cluster_holder_identities(register: DataFrame) -> DataFrame:
    """Cluster holder codes that are transitively linked by shared national or legal IDs.

    Codes sharing an ID are linked to the smallest of them rather than pairwise, so the edge count stays linear even if
    millions share a placeholder ID.
    """
    records = materialize(
        register.select("holder", "national_id", "legal_id").distinct()
    )
    holder_ids = (
        records.select(
            col("holder").alias("node"),
            explode(array("national_id", "legal_id")).alias("id"),
        )
        .withColumn("id", padded_id(blank_to_null("id")))
        .dropna()
    )
    edges = lookup_join(
        holder_ids, holder_ids.groupBy("id").agg(F.min("node").alias("neighbour")), "id"
    )
    components = connected_components(edges).withColumnRenamed("node", "holder")
    parties = components.groupBy("component").agg(
        F.min("holder").alias("party_code"), count("*").alias("party_size")
    )
    return (
        records.select("holder")
        .distinct()
        .join(lookup_join(components, parties, "component"), "holder", "left")
        .select(
            "holder",
            coalesce("party_code", "holder").alias("party_code"),
            coalesce("party_size", lit(1)).alias("party_size"),
        )
    )
