"""Price elasticity of cart additions, estimated from products whose price changed.

The model is Poisson: additions = views * product fixed effect * price ^ elasticity, with one
elasticity per category. Using only within-product variation eliminates the fixed effect, so that
expensive products being less (or more) popular isn't mistaken for a response to price.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    sqrt,
    when,
)

from aisleflow.analytics.products import filter_product_events
from aisleflow.functions.events import ADD_TO_CART, VIEW_ITEM, is_action
from aisleflow.functions.money import cents
from aisleflow.operators.joins import skew_join
from aisleflow.sources.scratch import materialize

# A weak normal prior (standard deviation 10) keeps the estimate finite on sparse data.
PRIOR_PRECISION = 0.01

MAX_NEWTON_STEPS = 200
MAX_STEP = 2.0
TOLERANCE = 0.01

_PRODUCT_KEYS = ["category", "product_id"]


def _aggregate_price_points(events: DataFrame) -> DataFrame:
    """Count views and cart adds per repriced product and price; ``shift`` is centred log price."""
    price_points = materialize(
        filter_product_events(events, VIEW_ITEM, ADD_TO_CART)
        .groupBy(*_PRODUCT_KEYS, cents("price").alias("cents"))
        .agg(
            count_if(is_action(VIEW_ITEM)).alias("views"),
            count_if(is_action(ADD_TO_CART)).alias("cart_adds"),
        )
    )
    # A cart add implies exposure to its price, even if no view was recorded. Events without a
    # positive price are included in the counts, but do not affect the estimate.
    has_price = col("cents") > 0
    exposure = when(col("views") > 0, col("views")).otherwise(col("cart_adds"))
    model_inputs = {
        "exposure": exposure,
        "responses": col("cart_adds"),
        "level": log("cents"),
    }
    price_points = price_points.withColumns(
        {name: when(has_price, value) for name, value in model_inputs.items()}
    )
    mean_log_price = (F.sum(col("exposure") * col("level")) / F.sum("exposure")).alias(
        "usual"
    )
    price_stats = price_points.groupBy(_PRODUCT_KEYS).agg(
        mean_log_price, count("level").alias("prices")
    )
    log_ratio = col("level") - col("usual")
    return skew_join(
        price_points, price_stats.filter("prices > 1"), _PRODUCT_KEYS
    ).withColumn("shift", log_ratio)


def _newton_step(price_points: DataFrame, max_step: float) -> DataFrame:
    """Update each category's ``elasticity`` by one Newton step, clipped to ``max_step``."""
    log_ratio = col("shift")
    adds = col("responses")
    elasticity = col("elasticity")
    expected = col("exposure") * exp(elasticity * log_ratio)

    def weighted_mean(value: Column) -> Column:
        return F.sum(expected * value) / F.sum(expected)

    information = F.sum("information") + PRIOR_PRECISION
    step = (F.sum("gradient") - PRIOR_PRECISION * elasticity) / information
    return (
        price_points.groupBy(*_PRODUCT_KEYS, elasticity)
        .agg(
            F.sum("views").alias("views"),
            F.sum("cart_adds").alias("cart_adds"),
            (F.sum(adds * log_ratio) - F.sum(adds) * weighted_mean(log_ratio)).alias(
                "gradient"
            ),
            (
                F.sum(adds)
                * (weighted_mean(log_ratio * log_ratio) - weighted_mean(log_ratio) ** 2)
            ).alias("information"),
        )
        .groupBy("category", elasticity)
        .agg(
            count("*").alias("repriced_products"),
            F.sum("views").alias("views"),
            F.sum("cart_adds").alias("cart_adds"),
            greatest(least(step, lit(max_step)), lit(-max_step)).alias("step"),
            (1 / sqrt(information)).alias("standard_error"),
        )
        .withColumn("elasticity", elasticity + col("step"))
    )


def estimate_price_elasticity(events: DataFrame) -> DataFrame:
    """Estimate the price elasticity of cart additions for each category with a repriced product.

    An elasticity of -2 means that a 1% higher price results in 2% fewer additions per view.
    """
    price_points = materialize(_aggregate_price_points(events))
    current = price_points.withColumn("elasticity", lit(0.0))
    for iteration in range(1, MAX_NEWTON_STEPS + 1):
        # Decay the maximum step size to prevent oscillation around the optimum.
        estimates = materialize(_newton_step(current, MAX_STEP / iteration**0.25))
        if estimates.filter(F.abs("step") > TOLERANCE).isEmpty():
            count_columns = ["repriced_products", "views", "cart_adds"]
            return estimates.select(
                "category", *count_columns, "elasticity", "standard_error"
            )
        current = skew_join(
            price_points, estimates.select("category", "elasticity"), ["category"]
        )
    raise RuntimeError(f"The elasticities did not converge in {MAX_NEWTON_STEPS} steps")
