"""K-means clustering of examinations by age, BMI and blood pressure."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortrisk.functions.columns import all_not_null, lookup, percent
from cohortrisk.operators.splits import SEED
from cohortrisk.schemas import LABEL
from cohortrisk.sources.scratch import checkpoint, materialize
from cohortrisk.sources.tables import from_records

MEASURES = ("age_years", "bmi", "ap_hi", "ap_lo")
SCHEMA = "id bigint, cardio int, cluster_no int, centre_distance double, cluster_risk_pct double"

# The fast settings almost always converge. The stricter fallback is for data dominated by
# duplicates of a few points, where the fast fit can stop early or initialise too few centroids.
EFFORTS = (
    {"initSteps": 2, "tol": 5e-3, "maxIter": 100},
    {"initSteps": 20, "tol": 0.0, "maxIter": 1_000},
)

# Convergence threshold: the fraction of rows that must be closest to their own cluster's centroid.
SETTLED_SHARE = 0.995


def cluster_exams(
    cleaned_df: DataFrame, num_clusters: int = 5, seed: int = SEED
) -> DataFrame:
    """Run k-means on the standardised measures, skipping examinations with a null measure.

    Clusters are numbered from 1 by mean systolic pressure. The label is not used for clustering.
    Raises ``ValueError`` if the fit does not converge even with the fallback settings.
    """
    rows = materialize(
        cleaned_df.where(all_not_null(MEASURES)).select("id", LABEL, *MEASURES),
        "points",
    )
    if rows.isEmpty():
        return from_records(cleaned_df.sparkSession, [], SCHEMA)
    scaled_df = _standardise_measures(rows)
    feature_vector = array_to_vector(F.array(*MEASURES))
    # Deduplicate and weight by exam count so each iteration visits a distinct point only once.
    # MLlib reads the input twice and zips the points with their norms by position. Row order after
    # a shuffle across executors is nondeterministic, so checkpoint first.
    weighted_df = checkpoint(scaled_df.groupBy(*MEASURES).count()).withColumn(
        "features", feature_vector
    )
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    k_means = KMeans(
        k=num_clusters,
        seed=seed,
        solver="row",
        weightCol="count",
        predictionCol="cluster",
    )
    for params in EFFORTS:
        model = k_means.setParams(**params).fit(weighted_df)
        clustered_df = model.transform(scaled_df.withColumn("features", feature_vector))
        cluster_stats = _describe_clusters(clustered_df)
        distances = {
            cluster.cluster: _distance_to(cluster) for cluster in cluster_stats
        }
        centroid_distance = lookup("cluster", distances)
        is_nearest = centroid_distance <= F.array_min(F.array(*distances.values()))
        nearest_fraction = clustered_df.agg(F.avg(is_nearest.cast("int"))).first()[0]
        if len(cluster_stats) == num_clusters and nearest_fraction >= SETTLED_SHARE:
            break
    else:
        if (
            len(cluster_stats) < weighted_df.limit(num_clusters).count()
            or nearest_fraction < SETTLED_SHARE
        ):
            raise ValueError(
                f"The clustering didn't settle: {len(cluster_stats)} clusters have rows, and "
                f"{nearest_fraction:.1%} of the rows are nearest to their own"
            )
    cluster_numbers = {
        cluster.cluster: number for number, cluster in enumerate(cluster_stats, 1)
    }
    cluster_risks = {cluster.cluster: cluster.risk_pct for cluster in cluster_stats}
    return clustered_df.select(
        "id",
        LABEL,
        lookup("cluster", cluster_numbers).alias("cluster_no"),
        centroid_distance.alias("centre_distance"),
        lookup("cluster", cluster_risks).alias("cluster_risk_pct"),
    )


def _standardise_measures(rows: DataFrame) -> DataFrame:
    """Convert measures to z-scores using the sample standard deviation; constants become 0."""
    stats = rows.agg(
        *[F.array(F.avg(name), F.stddev(name)) for name in MEASURES]
    ).first()
    return rows.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(MEASURES, stats, strict=True)
        }
    )


def _describe_clusters(clustered_df: DataFrame) -> list[Row]:
    """Return each cluster's centroid and disease rate, sorted by ascending systolic pressure."""
    risk = percent(F.count_if(F.col(LABEL) == 1), F.count("*")).alias("risk_pct")
    means = [F.avg(name).alias(name) for name in MEASURES]
    cluster_stats = clustered_df.groupBy("cluster").agg(risk, *means).collect()
    return sorted(cluster_stats, key=lambda cluster: (cluster.ap_hi, cluster.cluster))


def _distance_to(cluster: Row) -> Column:
    return F.sqrt(sum((F.col(name) - cluster[name]) ** 2 for name in MEASURES))
