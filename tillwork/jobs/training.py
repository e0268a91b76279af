"""Jobs that train a model, save it and evaluate it on held-out data."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.models.completion import (
    evaluate_completion,
    fit_completion_model,
    label_orders,
    score_orders,
)
from tillwork.models.propensity import (
    PropensityModel,
    label_user_sources,
    evaluate_propensity,
)
from tillwork.models.segments import fit_segments
from tillwork.operators.customers import customer_spend
from tillwork.plans.scratch import checkpoint
from tillwork.sources.tables import write_table


def segment_customers(shop_orders: DataFrame, output_folder: str) -> DataFrame:
    """Fit four customer segments and assign every customer. Writes ``model``, ``customers``."""
    spend = checkpoint(customer_spend(shop_orders))
    model = fit_segments(spend)
    model.save(shop_orders.sparkSession, f"{output_folder}/model")
    return write_table(model.assign(spend), f"{output_folder}/customers")


def train_completion_model(
    shop_orders: DataFrame, cutoff: date, output_folder: str
) -> DataFrame:
    """Train an order completion model on orders before ``cutoff`` and score those on or after it.

    Writes ``model``, ``scores`` and ``quality``, the prediction error on the scored orders.
    """
    labelled = label_orders(shop_orders)
    model = fit_completion_model(labelled.filter(F.col("order_day") < cutoff))
    model.write().overwrite().save(f"{output_folder}/model")
    held_out_orders = labelled.filter(F.col("order_day") >= cutoff)
    predictions = score_orders(model, held_out_orders).select(
        "seq", "completed", "probability"
    )
    scores = write_table(predictions, f"{output_folder}/scores")
    write_table(evaluate_completion(scores), f"{output_folder}/quality")
    return scores


def train_propensity_model(
    visits: DataFrame,
    purchases: DataFrame,
    output_folder: str,
    held_out_endings: str = "0123",
) -> DataFrame:
    """Train a purchase propensity model on users' traffic sources and score every visitor.

    Users whose ID ends in one of ``held_out_endings`` are held out from training. Writes ``model``,
    ``scores`` and ``quality``, which is evaluated on the held-out users.
    """
    is_held_out = F.right("user_id", F.lit(1)).isin(list(held_out_endings))
    labelled = checkpoint(
        label_user_sources(visits, purchases).withColumn("held_out", is_held_out)
    )
    model = PropensityModel.fit(labelled.filter(~F.col("held_out")))
    model.save(f"{output_folder}/model")
    columns = ["user_id", "visit_count", "is_buyer", "held_out", "probability"]
    scores = write_table(
        model.score(labelled).select(*columns), f"{output_folder}/scores"
    )
    write_table(
        evaluate_propensity(scores.filter("held_out")), f"{output_folder}/quality"
    )
    return scores
