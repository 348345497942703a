"""Patient identity clusters: records that share an email or a phone number.

Links are the connected components of a bipartite graph between patients and contact
tokens (lower-cased email, phone digits). No pairs of patients are ever formed, so a
household email shared by a third of all patients is one node with many edges, not a
quadratic join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinical_lake.operators.components import connected_components

NOT_AVAILABLE = "Not Available"


def contact_tokens(patients: DataFrame) -> DataFrame:
    """(patient_id, token) edges: one per usable email and phone of each patient."""
    people = patients.where(F.col("patient_id").isNotNull())
    email = F.when(
        F.col("contact_email").isNotNull() & (F.col("contact_email") != NOT_AVAILABLE),
        F.concat(F.lit("email:"), F.lower("contact_email")),
    )
    digits = F.regexp_replace(F.col("contact_phone"), "[^0-9]", "")
    phone = F.when(
        F.col("contact_phone").isNotNull() & (F.col("contact_phone") != NOT_AVAILABLE) & (F.length(digits) > 0),
        F.concat(F.lit("phone:"), digits),
    )
    edges = people.select("patient_id", F.explode(F.array(email, phone)).alias("token"))
    return edges.where(F.col("token").isNotNull()).distinct()


def identity_clusters(patients: DataFrame) -> DataFrame:
    """Patients in clusters of two or more, with the cluster's smallest id and size."""
    # A leading 0 sorts patients before tokens, so a component is named by its smallest patient.
    edges = contact_tokens(patients).select(
        F.concat(F.lit("0"), "patient_id").alias("patient"), F.concat(F.lit("1"), "token").alias("token")
    )
    members = connected_components(edges, "patient", "token").where(F.col("node").startswith("0"))
    labels = members.select(F.expr("substring(node, 2)").alias("patient_id"), F.expr("substring(component, 2)").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes.where(F.col("cluster_size") >= 2), "cluster_id").select(
        "patient_id", "cluster_id", "cluster_size"
    )
