"""Order completion prediction from payment, shipping, product and price features."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.models.logistic import fit_logistic, with_probability
from tillwork.operators.orders import is_completed, with_valid_day

# Number of feature hashing buckets. Hashing fixes the model size and handles unseen categories.
HASH_SIZE = 1 << 15
L2_PENALTY = 4.0


def _features() -> dict[str, Column]:
    def to_category(*cols: Column | str) -> Column:
        # JSON encoding distinguishes null from any string and keeps feature crosses unambiguous.
        return F.to_json(F.array(*cols))

    price = F.col("total_price").cast("double")
    return {
        "payment_level": to_category("payment_method"),
        "shipping_level": to_category("shipping_type"),
        "checkout_level": to_category("payment_method", "shipping_type"),
        "product_level": to_category("product_type"),
        "price_level": to_category(F.signum(price) * F.ceil(F.log1p(F.abs(price)))),
        "addon_level": to_category(F.signum("addon_total")),
    }


def label_orders(orders: DataFrame) -> DataFrame:
    """Filter to orders with a status and a valid date, and add ``order_day`` and ``completed``."""
    orders_with_status = orders.filter(F.col("order_status").isNotNull())
    return with_valid_day(orders_with_status).withColumn("completed", is_completed())


def fit_completion_model(labeled_orders: DataFrame) -> PipelineModel:
    """Fit a logistic regression model on the output of ``label_orders``."""
    features = _features()
    hasher = FeatureHasher(
        numFeatures=HASH_SIZE, inputCols=list(features), outputCol="features"
    )
    examples = labeled_orders.withColumns(features)
    return fit_logistic(examples, list(features), "completed", hasher, L2_PENALTY)


def score_orders(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add the predicted completion ``probability``. Nulls and unseen categories are supported."""
    features = _features()
    return with_probability(model, orders.withColumns(features)).drop(*features)


def evaluate_completion(predictions: DataFrame) -> DataFrame:
    """Return one row comparing the model's mean squared error with a constant baseline.

    The baseline always predicts the observed overall completion rate.
    """
    label = F.col("completed").cast("double")
    return predictions.agg(
        F.count("*").alias("order_count"),
        F.avg(label).alias("completion_rate"),
        F.avg((F.col("probability") - label) ** 2).alias("mean_squared_error"),
        F.var_pop(label).alias("constant_error"),
    )
