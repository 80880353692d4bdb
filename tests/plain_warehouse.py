"""DuckDB reference implementation of the warehouse refresh, using each model's plain SQL."""

from aisleflow.plain_sql import get_plain_sql
from aisleflow.warehouse import queries
from aisleflow.warehouse.inputs import EXPORTS
from tests.support import connect

NOT_NULL_COLUMNS = {
    "stg_events": "session_id event_time client_id event_id",
    "stg_total_revenue": "event_date",
    "dim_products": "product_id price",
    "dim_user": "client_id",
    "fact_purchases": "session_id event_id transaction_id product_id quantity event_name",
    "fact_events": "session_id event_id event_time event_name",
    "mart_conversion_funnel": "utm_source",
}
VIOLATION_QUERIES = {
    **{
        (table, column, "not_null"): f"FROM {table} WHERE {column} IS NULL"
        for table, columns in NOT_NULL_COLUMNS.items()
        for column in columns.split()
    },
    **{
        (table, "event_id", "unique"): (
            f"SELECT 1 FROM {table} GROUP BY event_id HAVING count(*) > 1"
        )
        for table in ("stg_events", "fact_purchases", "fact_events")
    },
    ("dim_products", "price", "non_negative"): "FROM dim_products WHERE price < 0",
    ("fact_purchases", "product_id", "relationship"): (
        "FROM fact_purchases ANTI JOIN dim_products USING (product_id) WHERE product_id IS NOT NULL"
    ),
}
FUNNEL_SQL = """
    SELECT utm_source, count(DISTINCT session_id),
        count(DISTINCT session_id) FILTER (event_name = 'view_item'),
        count(DISTINCT session_id) FILTER (event_name = 'add_to_cart'),
        count(DISTINCT session_id) FILTER (event_name = 'purchase')
    FROM fact_events JOIN dim_user USING (client_id) WHERE valid_to IS NULL GROUP BY ALL"""
LAYERS = {
    "staging": {
        "stg_events": get_plain_sql(queries.stage_events),
        "stg_total_revenue": get_plain_sql(queries.stage_revenue),
    },
    "dimensions": {
        "dim_products": get_plain_sql(queries.snapshot_products),
        "dim_user": get_plain_sql(queries.snapshot_users),
    },
    "marts": {
        "fact_events": get_plain_sql(queries.load_fact_events),
        "fact_purchases": get_plain_sql(queries.load_fact_purchases),
        "mart_conversion_funnel": FUNNEL_SQL,
    },
}


class ReferenceWarehouse:
    def __init__(self, dataset: str, filled: bool):
        self.db = connect(dataset)
        self.db.execute("CREATE TABLE recording AS FROM shop_events")
        for name, export in EXPORTS.items():
            self.db.execute(f"CREATE TABLE {name} AS FROM {export} WHERE {filled}")
            self.db.execute(f"CREATE OR REPLACE VIEW {export} AS FROM {name}")
        self.db.execute(f"CREATE TABLE mart_conversion_funnel AS {FUNNEL_SQL} LIMIT 0")

    def use_events(self, sql: str) -> None:
        self.db.execute(f"CREATE OR REPLACE VIEW shop_events AS {sql}")

    def rows(self, sql: str) -> list[tuple]:
        return self.db.execute(sql).fetchall()

    def count(self, sql: str) -> int:
        return self.rows(f"SELECT count(*) FROM ({sql})")[0][0]

    def refresh(self, day: str = "2025-04-07", gated: bool = True) -> list[tuple]:
        """Refresh the models and return one row per data quality check.

        Each row is (table, column, check, layer, severity, failures, status).
        """
        report = []
        for layer, models in LAYERS.items():
            skip_layer = gated and any(row[-1] == "fail" for row in report)
            for name, sql in {} if skip_layer else models.items():
                self._store(name, sql.replace("2025-04-07", day))
            for check, violation_sql in VIOLATION_QUERIES.items():
                if check[0] in models:
                    severity = (
                        "warn" if check[:2] == ("stg_events", "client_id") else "error"
                    )
                    failures = None if skip_layer else self.count(violation_sql)
                    failure_status = "warn" if severity == "warn" else "fail"
                    status = (
                        "skipped"
                        if skip_layer
                        else failure_status if failures else "pass"
                    )
                    report.append((*check, layer, severity, failures, status))
        return report

    def _store(self, name: str, sql: str) -> None:
        self.db.execute(f"CREATE OR REPLACE TABLE draft AS {sql}")
        self.db.execute(f"CREATE TABLE IF NOT EXISTS {name} AS FROM draft")
        self.db.execute(f"DELETE FROM {name}; INSERT INTO {name} BY NAME FROM draft")
