"""Member segmentation, providing peer groups to compare gap report entries against."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, sqrt, var_pop

from tallyhouse.functions.labels import CASH_KINDS
from tallyhouse.functions.money import signed_log
from tallyhouse.session import materialize

MEASURES = [*CASH_KINDS, "house_win"]
# K-means converges once no centroid moves by more than this fraction of the total standard deviation.
CONVERGENCE_TOLERANCE = 0.001


def assign_member_segments(
    totals: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster members by their log-scaled totals with k-means and add a ``segment`` column."""
    members = materialize(totals.select("member_id", *MEASURES))
    features = [signed_log(name) for name in MEASURES]
    total_stddev = members.agg(sqrt(sum(map(var_pop, features)))).first()[0]
    if not total_stddev:
        # The input is empty or has zero variance, and k-means needs two distinct points.
        return members.withColumn("segment", lit(0))
    features_df = members.withColumn("features", array_to_vector(array(*features)))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=CONVERGENCE_TOLERANCE * total_stddev
    ).fit(features_df)
    return model.setPredictionCol("segment").transform(features_df).drop("features")
