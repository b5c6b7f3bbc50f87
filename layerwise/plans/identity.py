"""Customer identity resolution across the CRM and the two ERP customer tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerwise import schemas as S
from layerwise.functions import normalize_customer_id
from layerwise.functions.keys import DEMOGRAPHICS_PREFIX, LOCATIONS_PREFIX
from layerwise.operators.graph import connected_components

_ID, _KEY = "I:", "K:"


def identity_groups(crm: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Group rows of the three customer tables that denote the same customer.

    Rows link when their normalised ids agree, and CRM rows also when their
    trimmed, upper-cased business keys agree; groups are the transitive closure.
    Each input DataFrame must carry ``row_position``. The group key is the least
    normalised id in the group, NULL when it has none.
    """
    nodes = reduce(DataFrame.unionByName, [
        crm.select(F.lit(S.CRM_CUSTOMERS).alias("source_table"), "row_position", F.col("cst_id").alias("raw_key"),
                   normalize_customer_id("cst_id").alias("_nid"), F.upper(F.trim("cst_key")).alias("_bkey")),
        demographics.select(F.lit(S.ERP_DEMOGRAPHICS).alias("source_table"), "row_position", F.col("cid").alias("raw_key"),
                            normalize_customer_id("cid", DEMOGRAPHICS_PREFIX).alias("_nid"), F.lit(None).cast("string").alias("_bkey")),
        locations.select(F.lit(S.ERP_LOCATIONS).alias("source_table"), "row_position", F.col("cid").alias("raw_key"),
                         normalize_customer_id("cid", LOCATIONS_PREFIX).alias("_nid"), F.lit(None).cast("string").alias("_bkey")),
    ])
    id_vertex = F.concat(F.lit(_ID), F.col("_nid"))
    key_vertex = F.concat(F.lit(_KEY), F.col("_bkey"))
    nodes = nodes.withColumn("vertex", F.coalesce(id_vertex, key_vertex))
    edges = nodes.filter(F.col("_nid").isNotNull() & F.col("_bkey").isNotNull()).select(
        id_vertex.alias("src"), key_vertex.alias("dst")
    )
    vertices = nodes.filter(F.col("vertex").isNotNull()).select("vertex").unionByName(edges.select(F.col("dst").alias("vertex")))
    labels = connected_components(edges, vertices)
    labelled = nodes.join(labels, "vertex", "left")
    sizes = labelled.filter(F.col("label").isNotNull()).groupBy("label").agg(F.count(F.lit(1)).alias("_size"))
    group_key = F.when(F.col("label").startswith(_ID), F.substring("label", len(_ID) + 1, 1 << 30))
    return labelled.join(sizes, "label", "left").select(
        "source_table", "row_position", "raw_key",
        group_key.alias("group_key"),
        F.coalesce(F.col("_size"), F.lit(1)).cast("bigint").alias("group_size"),
    )
