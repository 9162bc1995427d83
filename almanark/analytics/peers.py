"""Country similarity: nearest neighbours and peer groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from almanark.learning.scaling import Scaling
from almanark.models.features import INCOME, LOG_INCOME, with_log_income
from almanark.operators.components import connected_components
from almanark.operators.neighbours import nearest_neighbours
from almanark.operators.versions import latest_per_key
from almanark.sources.scratch import materialize

PROFILE_MEASURES = (INCOME, "Esperance_vie", "Chomage", "Acces_electricite")
PROFILE_FEATURES = (LOG_INCOME, *PROFILE_MEASURES[1:])


def country_profiles(features: DataFrame) -> DataFrame:
    """Materialize ``pays_code`` and the profile features from each country's latest year where all are present."""
    complete = (
        with_log_income(features)
        .select("pays_code", "annee", *PROFILE_FEATURES)
        .dropna()
    )
    return materialize(latest_per_key(complete, ["pays_code"], ["annee"]).drop("annee"))


def closest_peers(
    profiles: DataFrame, n_peers: int = 5, slack: float = 1.0
) -> DataFrame:
    """Find each country's nearest neighbours by standardised profile; approximate if ``slack`` is above 1."""
    feature_vector = Scaling.fit(profiles, PROFILE_FEATURES).point()
    points = profiles.select(
        col("pays_code").alias("id"), feature_vector.alias("point")
    )
    return nearest_neighbours(points, n_peers, slack).toDF(
        "pays_code", "rank", "peer_code", "distance"
    )


def mutual_peer_groups(profiles: DataFrame, max_rank: int = 3) -> DataFrame:
    """Find connected components of the mutual nearest neighbour graph, labelled by their lowest country code."""
    pair_columns = ("pays_code", "peer_code")
    mutual_edges = (
        closest_peers(profiles, max_rank)
        .groupBy(
            least(*pair_columns).alias("node"), greatest(*pair_columns).alias("other")
        )
        .count()
        .filter(col("count") == 2)
    )
    members = materialize(
        connected_components(
            profiles.select(col("pays_code").alias("node")), mutual_edges
        )
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_code"), count("*").alias("group_size")
    )
    labelled = members.join(materialize(groups), "component")
    return labelled.select(col("node").alias("pays_code"), "group_code", "group_size")
