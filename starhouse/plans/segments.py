"""Dealer segmentation by volume, order size and price level."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, log

from starhouse.model import DEALER, MEASURES
from starhouse.operators.joins import filled
from starhouse.plans.maintenance import add_attributes
from starhouse.plans.silver import get_latest_versions
from starhouse.sources.scratch import checkpoint_measured
from starhouse.sources.warehouse import Warehouse

TRAITS = ("sale_count", "units_per_sale", "revperunit")
SEED = 1
# Convergence tolerance: the maximum centroid movement, in standard deviations. Failure to converge is an error.
SETTLED_MOVE = 0.01
MAX_ITERATIONS = 10_000
# Features with a standard deviation at or below this are effectively constant and are excluded from clustering.
ROUNDING_NOISE = 1e-12


def build_dealer_features(bronze: DataFrame) -> DataFrame:
    """Compute each dealer's sale count, average order size and unit price, excluding returns and deposits."""
    sales = get_latest_versions(bronze, "dealer_id", *MEASURES)
    sales = filled(sales, ["dealer_id"]).where("revenue > 0 AND units_sold > 0")
    return sales.groupBy("dealer_id").agg(
        count("*").alias("sale_count"),
        expr("sum(units_sold) / count(*) AS units_per_sale"),
        expr("sum(revenue) / sum(units_sold) AS revperunit"),
    )


def segment_dealers(bronze: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each dealer's features and ``segment_no``, using k-means on standardized log-transformed features.

    Segments are numbered by ascending volume so that the labels are comparable across runs.
    """
    stat_exprs = {
        name: expr(f"struct(avg(ln({name})), stddev_pop(ln({name})))")
        for name in TRAITS
    }
    # Seeded k-means initialization depends on row order, which is nondeterministic after a shuffle.
    features, stats = checkpoint_measured(
        build_dealer_features(bronze).sortWithinPartitions("dealer_id"), **stat_exprs
    )
    scaled = {
        f"scaled_{name}": (log(name) - mean) / stddev
        for name, (mean, stddev) in stats.items()
        if (stddev or 0) > ROUNDING_NOISE
    }
    if not scaled:
        return features.withColumn("segment_no", lit(1))

    vectors = VectorAssembler(inputCols=list(scaled), outputCol="features").transform(
        features.withColumns(scaled)
    )
    model = KMeans(
        k=num_segments, seed=SEED, maxIter=MAX_ITERATIONS, tol=SETTLED_MOVE
    ).fit(vectors)
    if model.summary.numIter >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the segments had not settled after {MAX_ITERATIONS} iterations"
        )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    labels = lit([sorted(centroids).index(centroid) + 1 for centroid in centroids])
    return model.transform(vectors).select(
        *features.columns, labels[col("prediction")].alias("segment_no")
    )


def add_dealer_segment(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Add ``segment_no`` to the dealer dimension. It is null for dealers without sales."""
    add_attributes(
        warehouse, DEALER, segment_dealers(bronze).select("dealer_id", "segment_no")
    )
