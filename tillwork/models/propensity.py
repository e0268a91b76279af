"""Purchase propensity model based on a user's traffic sources.

Sources have unbounded cardinality, so they are target encoded rather than given individual
coefficients. Each is encoded by its buyer rate in the training data, and a logistic regression
combines a user's mean encoding with their visit count and number of distinct sources.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.functions.basics import total
from tillwork.models.logistic import fit_logistic, with_probability
from tillwork.operators.funnel import buyer_lookup
from tillwork.operators.traffic import visits_per_source
from tillwork.plans.joins import Lookup
from tillwork.plans.ordering import Ranking
from tillwork.sources.tables import write_table

# Pseudo-count of visitors used to smooth a source's buyer rate towards the overall rate.
PRIOR_VISITORS = 10
L2_PENALTY = 0.01

_FEATURE_COLUMNS = ["lift", "log_visits", "log_sources"]


def label_user_sources(visits: DataFrame, purchases: DataFrame) -> DataFrame:
    """Return the ``visit_count`` and ``is_buyer`` label per identified user and source."""
    user_sources = visits_per_source(visits.filter(F.col("user_id").isNotNull()))
    return (
        buyer_lookup(purchases)
        .join(user_sources, "left", spread_by=["source"])
        .select(
            "user_id",
            "source",
            "visit_count",
            F.isnotnull("category").alias("is_buyer"),
        )
    )


def _build_features(
    user_sources: DataFrame, source_lookup: Lookup, lift: Column
) -> DataFrame:
    """Build one feature row per user, rounded so that identical rows can be grouped and counted."""
    user_columns = [
        name for name in user_sources.columns if name not in ("source", "visit_count")
    ]
    total_visits = F.sum("visit_count")
    return (
        source_lookup.join(user_sources, "left", spread_by=["user_id"])
        .groupBy(*user_columns)
        .agg(
            total_visits.alias("visit_count"),
            F.round(total(lift * F.col("visit_count")) / total_visits, 3).alias("lift"),
            F.round(F.log(total_visits), 1).alias("log_visits"),
            F.round(F.log(F.count("*")), 1).alias("log_sources"),
        )
    )


def _lift(buyers: Column, visitors: Column) -> Column:
    return (buyers - F.col("overall_share") * visitors) / (visitors + PRIOR_VISITORS)


@dataclass(frozen=True)
class PropensityModel:
    """Per-source visitor and buyer counts, and the logistic regression that uses them."""

    sources: Lookup
    regression: PipelineModel

    @classmethod
    def fit(cls, labelled_df: DataFrame) -> "PropensityModel":
        """Fit the model on the output of ``label_user_sources``."""
        label = F.col("is_buyer").cast("int")
        base_rate = (
            labelled_df.select("user_id", "is_buyer")
            .distinct()
            .agg(F.avg(label))
            .scalar()
        )
        source_counts = labelled_df.groupBy("source").agg(
            F.count("*").alias("visitors"), F.sum(label).alias("buyers")
        )
        source_lookup = Lookup(
            source_counts.withColumn("overall_share", base_rate), "source"
        )
        # Use leave-one-out encoding, otherwise a rare source would leak the user's label.
        leave_one_out_lift = _lift(F.col("buyers") - label, F.col("visitors") - 1)
        assembler = VectorAssembler(inputCols=_FEATURE_COLUMNS, outputCol="features")
        train_df = _build_features(labelled_df, source_lookup, leave_one_out_lift)
        return cls(
            source_lookup,
            fit_logistic(train_df, _FEATURE_COLUMNS, "is_buyer", assembler, L2_PENALTY),
        )

    def score(self, user_sources: DataFrame) -> DataFrame:
        """Predict each user's ``probability`` from ``user_id``, ``source`` and ``visit_count``.

        Additional columns must be user-level attributes and are passed through. An unseen source
        is treated as having the overall buyer rate.
        """
        lift = _lift(F.col("buyers"), F.col("visitors"))
        features_df = _build_features(user_sources, self.sources, lift)
        return with_probability(self.regression, features_df).drop(*_FEATURE_COLUMNS)

    def save(self, path: str) -> None:
        """Save the source counts and the regression model under ``path``."""
        write_table(self.sources.table, f"{path}/sources")
        self.regression.write().overwrite().save(f"{path}/regression")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PropensityModel":
        """Load a model written by ``save``."""
        source_lookup = Lookup(spark.read.parquet(f"{path}/sources"), "source")
        return cls(source_lookup, PipelineModel.load(f"{path}/regression"))


def evaluate_propensity(predictions: DataFrame) -> DataFrame:
    """Return one row with the user count, buyer count and exact ROC AUC.

    The AUC is computed from the buyers' ranks by score (Mann-Whitney U), with tied scores assigned
    their mean rank. It is null unless both classes are present.
    """
    ranking = Ranking(
        predictions.select("probability", "user_id", "is_buyer"),
        ["probability", "user_id"],
    )
    score_groups = ranking.numbered().groupBy("probability")
    score_groups = score_groups.agg(
        F.count("*").alias("users"),
        F.count_if("is_buyer").alias("buyers"),
        F.avg("row_no").alias("rank"),
    )
    users, buyers = total("users"), total("buyers")
    u_statistic = F.sum(F.col("buyers") * F.col("rank")) - buyers * (buyers + 1.0) / 2
    return score_groups.agg(
        users.alias("users"),
        buyers.alias("buyers"),
        F.try_divide(u_statistic, buyers.cast("double") * (users - buyers)).alias(
            "area_under_roc"
        ),
    )
