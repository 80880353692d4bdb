"""Default data quality checks, run on every refresh unless overridden."""

from aisleflow.quality.checks import Check, NotNull, Relationship, Satisfies, Unique

WAREHOUSE_CHECKS: tuple[Check, ...] = (
    NotNull("stg_events", "session_id"),
    NotNull("stg_events", "event_time"),
    NotNull("stg_events", "client_id", severity="warn"),
    NotNull("stg_events", "event_id"),
    Unique("stg_events", "event_id"),
    NotNull("stg_total_revenue", "event_date"),
    NotNull("dim_products", "product_id"),
    NotNull("dim_products", "price"),
    Satisfies("dim_products", "price", "price >= 0", label="non_negative"),
    NotNull("dim_user", "client_id"),
    NotNull("fact_purchases", "session_id"),
    NotNull("fact_purchases", "event_id"),
    Unique("fact_purchases", "event_id"),
    NotNull("fact_purchases", "transaction_id"),
    NotNull("fact_purchases", "product_id"),
    Relationship("fact_purchases", "product_id", "dim_products", "product_id"),
    NotNull("fact_purchases", "quantity"),
    NotNull("fact_purchases", "event_name"),
    NotNull("fact_events", "session_id"),
    NotNull("fact_events", "event_id"),
    Unique("fact_events", "event_id"),
    NotNull("fact_events", "event_time"),
    NotNull("fact_events", "event_name"),
    NotNull("mart_conversion_funnel", "utm_source"),
)

# Catch nulls in raw deliveries that cause dead letters, dropped events or failed checks downstream.
DELIVERY_CHECKS: tuple[NotNull, ...] = (
    *[
        NotNull("shop_events", column)
        for column in ("session_id", "client_id", "user_id", "utm_source", "cart_total")
    ],
    *[
        NotNull("shop_events", column, where="event_name = 'purchase'")
        for column in ("transaction_id", "product_id", "quantity")
    ],
)
