"""Customer segmentation using k-means on order count, spend and add-on spend.

Centres are initialized from equal-sized spend quantiles, and no iteration can increase the distance
to the centres. The segments are therefore never worse than the quantile baseline, need no random
seed, and are ordered roughly from low to high spend. MLlib's DataFrame k-means does not support
custom initial centres.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.operators.customers import SPEND_COLUMNS
from tillwork.plans.ordering import Ranking
from tillwork.plans.scratch import cached
from tillwork.sources.tables import write_table

# K-means has converged once at most this fraction of customers would be reassigned. Failing to
# converge raises an error.
CONVERGENCE_THRESHOLD = 0.005
MAX_ITERATIONS = 1000

Point = tuple[float, ...]


def _log_features() -> list[Column]:
    return [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in SPEND_COLUMNS
    ]


def _squared_distances(centres: tuple[Point, ...]) -> Column:
    """Return the squared distance from the ``point`` column to each centre."""

    def squared_distance(centre: Point) -> Column:
        terms = [
            f"pow(point[{axis}] - {value:.17e}, 2)" for axis, value in enumerate(centre)
        ]
        return F.expr(" + ".join(terms))

    return F.array(*map(squared_distance, centres)).cast("array<double>")


def _nearest_centre(centres: tuple[Point, ...]) -> Column:
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


@dataclass(frozen=True)
class Segments:
    """A nearest-centre model over features computed as ``ln(1 + value)`` times ``scales``."""

    scales: Point
    centres: tuple[Point, ...]

    def point(self) -> Column:
        """Return the scaled feature vector for a ``customer_spend`` row."""
        return F.array(
            *(value * scale for value, scale in zip(_log_features(), self.scales))
        )

    def assign(self, spend_df: DataFrame) -> DataFrame:
        """Add ``segment`` to ``customer_spend`` rows, including customers unseen in training."""
        features_df = spend_df.withColumn("point", self.point())
        return features_df.withColumn("segment", _nearest_centre(self.centres)).drop(
            "point"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scales and centres as a single-row table."""
        centres = F.lit([list(centre) for centre in self.centres]).cast(
            "array<array<double>>"
        )
        columns = F.lit(list(self.scales)).alias("scales"), centres.alias("centres")
        write_table(spark.range(1, numPartitions=1).select(*columns), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segments":
        """Load a model written by ``save``."""
        scales, centres = spark.read.parquet(path).first()
        return cls(tuple(scales), tuple(map(tuple, centres)))


def fit_segments(spend_df: DataFrame, k: int = 4) -> Segments:
    """Fit ``k`` segments on ``customer_spend`` rows, running one aggregation per iteration."""
    by_spend = Ranking(spend_df, ["total_spend", "customer_id"])
    stddev_exprs = [
        F.when(F.max(col) > F.min(col), F.stddev_pop(col)) for col in _log_features()
    ]
    stddevs = by_spend.in_order().agg(*stddev_exprs).first()
    scales = tuple(1 / stddev if stddev else 0.0 for stddev in stddevs)
    point = Segments(scales, ()).point().alias("point")

    bucket = F.floor((F.col("row_no") - 1) * k / F.col("group_total"))
    centres, _ = _update_centres(
        by_spend.numbered().select(point, bucket.alias("cut")), F.col("cut")
    )
    with cached(by_spend.in_order().select(point)) as points:
        return Segments(scales, _run_kmeans(points, centres, k))


def _run_kmeans(
    points: DataFrame, centres: tuple[Point, ...], k: int
) -> tuple[Point, ...]:
    """Run Lloyd's algorithm from the given centres until the assignments converge."""
    prev_centres = None
    for _ in range(MAX_ITERATIONS):
        prev_segment = None if prev_centres is None else _nearest_centre(prev_centres)
        means, reassignment_rate = _update_centres(
            points, _nearest_centre(centres), prev_segment
        )
        if prev_centres is not None and reassignment_rate <= CONVERGENCE_THRESHOLD:
            return prev_centres
        outlier = _farthest_point(points, means) if len(means) < k else None
        prev_centres, centres = (
            (None, (*means, outlier)) if outlier else (centres, means)
        )
    raise RuntimeError(f"The segments did not converge in {MAX_ITERATIONS} passes")


def _update_centres(
    points: DataFrame, segment: Column, prev_segment: Column | None = None
) -> tuple[tuple[Point, ...], float]:
    """Return the mean of each non-empty segment and the fraction of points reassigned."""
    mean = F.array(*(F.avg(F.col("point")[axis]) for axis in range(len(SPEND_COLUMNS))))
    reassigned = (
        F.lit(False) if prev_segment is None else F.col("segment") != prev_segment
    )
    stats = sorted(
        points.withColumn("segment", segment)
        .groupBy("segment")
        .agg(
            mean.alias("mean"),
            F.count("*").alias("size"),
            F.count_if(reassigned).alias("moved"),
        )
        .collect()
    )
    reassignment_rate = sum(row.moved for row in stats) / max(
        sum(row.size for row in stats), 1
    )
    return tuple(tuple(row.mean) for row in stats), reassignment_rate


def _farthest_point(points: DataFrame, centres: tuple[Point, ...]) -> Point | None:
    """Return the farthest point to reseed an empty segment, or None if all lie on a centre."""
    min_distance = F.array_min(_squared_distances(centres))
    farthest = (
        points.filter(min_distance > 1e-12)
        .orderBy(min_distance.desc(), "point")
        .first()
    )
    return tuple(farthest.point) if farthest else None
