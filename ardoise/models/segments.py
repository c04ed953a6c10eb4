"""Customer segments by recency, frequency and spend, found by k-means over all pharmacies."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ardoise.functions.dates import day_literal, parse_iso_date
from ardoise.functions.labels import is_sale
from ardoise.functions.money import money_sum
from ardoise.sources.tables import ACCOUNT_KEY

RFM_FEATURES = ("recency_days", "sale_count", "spend")

_SEED = 17


def compute_rfm_features(ledger: DataFrame, as_of: date) -> DataFrame:
    """Compute each account's recency, frequency and spend from sales up to ``as_of``."""
    days_ago = F.date_diff(day_literal(as_of), parse_iso_date("date_text"))
    return (
        ledger.where(is_sale() & (days_ago >= 0))
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.min(days_ago).alias("recency_days"),
            F.count("*").alias("sale_count"),
            money_sum(F.abs("total")).alias("spend"),
        )
    )


def assign_segments(rfm_df: DataFrame, num_segments: int) -> DataFrame:
    """Add ``segment_no``. Features are log-transformed and standardized so that none dominates."""
    # Spark's k-means fails unless there are at least two distinct points.
    if not any(
        rfm_df.agg(
            *(F.min(feature) < F.max(feature) for feature in RFM_FEATURES)
        ).first()
    ):
        return rfm_df.withColumn("segment_no", F.lit(0))
    log_features = rfm_df.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, RFM_FEATURES)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled = scaler.fit(log_features).transform(log_features)
    kmeans = KMeans(k=num_segments, seed=_SEED, tol=0.01, predictionCol="segment_no")
    return kmeans.fit(scaled).transform(scaled).drop("logs", "features")


def compute_centroids(segmented: DataFrame) -> DataFrame:
    """Return the size and centroid of each segment, in the original feature units."""
    centroid_cols = (
        F.expm1(F.avg(F.log1p(feature))).alias(feature) for feature in RFM_FEATURES
    )
    return segmented.groupBy("segment_no").agg(
        F.count("*").alias("account_count"), *centroid_cols
    )
