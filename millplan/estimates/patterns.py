"""Cluster materials by their demand pattern over time."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millplan.estimates.weekly_demand import assign_lines_to_weeks
from millplan.functions.quantities import TOTAL_TYPE
from millplan.storage.scratch import materialize

MIN_ACTIVE_WEEKS = 4


def build_demand_curves(
    components: DataFrame, schedules: DataFrame, first_monday: date, weeks: int
) -> DataFrame:
    """Build a ``curve`` of cumulative demand share by week for each material with enough active weeks."""
    materials = (
        assign_lines_to_weeks(components, schedules, first_monday, weeks)
        .groupBy("material_id", "week")
        .agg(F.sum("required_qty").alias("qty"))
        .groupBy("material_id")
        .agg(
            F.collect_list(F.struct("week", "qty")).alias("weeks"),
            F.sum("qty").alias("total_qty"),
        )
        .filter(F.size("weeks") >= MIN_ACTIVE_WEEKS)
    )

    def cumulative_share(week: Column) -> Column:
        weeks_to_date = F.filter("weeks", lambda x: x["week"] <= week)
        cumulative_qty = F.aggregate(
            weeks_to_date, F.lit(0).cast(TOTAL_TYPE), lambda acc, x: acc + x["qty"]
        )
        return cumulative_qty.cast("double") / F.col("total_qty")

    curve = F.transform(F.sequence(F.lit(0), F.lit(weeks - 1)), cumulative_share)
    return materials.select(
        "material_id",
        F.size("weeks").alias("active_weeks"),
        "total_qty",
        curve.alias("curve"),
    )


def cluster_curves(curves: DataFrame, num_clusters: int) -> DataFrame:
    """Replace each ``curve`` with its k-means ``cluster_no`` and its Euclidean ``centre_distance`` to the centroid."""
    curves = materialize(curves.sortWithinPartitions("material_id"))
    if curves.isEmpty():
        clustered = curves.withColumn("cluster_no", F.lit(0))
    else:
        features = curves.withColumn("features", array_to_vector("curve"))
        model = KMeans(
            k=num_clusters, predictionCol="cluster_no", maxIter=60, tol=2e-3, seed=1
        ).fit(features)
        clustered = model.transform(features)

    # One row per cluster, so it is safe to broadcast.
    centroids = (
        clustered.select("cluster_no", F.posexplode("curve").alias("week", "share"))
        .groupBy("cluster_no", "week")
        .agg(F.avg("share").alias("share"))
        .groupBy("cluster_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("week", "share")))["share"].alias(
                "centre"
            )
        )
    )
    squared_diffs = F.zip_with(
        "curve", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(F.broadcast(centroids), "cluster_no").select(
        *curves.drop("curve").columns, "cluster_no", distance.alias("centre_distance")
    )
