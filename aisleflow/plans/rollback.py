"""Roll back a refresh. Each run logs its initial folders, and replaced folders are retained."""

import json
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from aisleflow.functions.clock import as_utc
from aisleflow.sources.files import Folder
from aisleflow.warehouse.tables import TABLE_KEYS, Warehouse

FoldersByTable = dict[str, list[str]]


def _get_run_log_folder(warehouse: Warehouse) -> Folder:
    return Folder(warehouse.spark, f"{warehouse.root}/runs")


def _format_log_filename(run_time: datetime) -> str:
    return f"{as_utc(run_time):%Y%m%dT%H%M%S.%f}.json"


def get_current_folders(warehouse: Warehouse) -> FoldersByTable:
    """Return the folders that currently make up each model's table."""
    return {name: table.folders() for name, table in warehouse.models().items()}


def record_run_start(warehouse: Warehouse, run_time: datetime) -> None:
    """Record the table state before a run. Retries keep the first attempt's record."""
    _get_run_log_folder(warehouse).create_text(
        _format_log_filename(run_time), json.dumps(get_current_folders(warehouse))
    )


def roll_back(warehouse: Warehouse, run_time: datetime) -> list[str]:
    """Restore the tables to their state before a run, which also rolls back all later runs.

    Each table is restored atomically, and unchanged tables are skipped. Nothing is restored if a
    required folder has expired from storage. Returns the names of the restored tables.
    """
    run_log = _get_run_log_folder(warehouse)
    tables = warehouse.models()
    if not run_log.exists(_format_log_filename(run_time)):
        raise LookupError(f"The warehouse knows no refresh of {run_time}")
    previous_folders = json.loads(run_log.read_text(_format_log_filename(run_time)))
    current_folders = get_current_folders(warehouse)
    changed_tables = [
        name for name in tables if previous_folders[name] != current_folders[name]
    ]
    for name in changed_tables:
        if not all(
            map(
                Folder(warehouse.spark, tables[name].path).exists,
                previous_folders[name],
            )
        ):
            raise FileNotFoundError(
                f"Files that {name} had before {run_time} have expired"
            )
    for name in changed_tables:
        tables[name].publish(previous_folders[name], retired=current_folders[name])
    return changed_tables


def with_row_identifiers(df: DataFrame, table_name: str) -> DataFrame:
    """Add ``table_name``, ``key_value`` and ``row_time`` to the rows of an SCD or fact table."""
    key_column, time_column = TABLE_KEYS[table_name]
    identifiers = {
        "table_name": lit(table_name),
        "key_value": col(key_column),
        "row_time": col(time_column),
    }
    return df.withColumns(identifiers)


def find_rolled_back_rows(
    warehouse: Warehouse, table_name: str, pre_rollback_folders: list[str]
) -> DataFrame:
    """Return the rows that a rollback removed or reverted, with the ``action`` taken on each.

    Only the folders that differ are compared.
    """
    table = warehouse.models()[table_name]
    folders_before = set(pre_rollback_folders)
    folders_after = set(table.folders())
    is_scd = "valid_to" in table.schema.names
    join_keys = list(TABLE_KEYS[table_name] if is_scd else TABLE_KEYS[table_name][:1])
    row_struct = struct(*table.schema.names)
    restored_df = table.read(folders_after - folders_before).select(
        *join_keys, row_struct.alias("restored")
    )
    action = when(col("restored").isNull(), "removed")
    return (
        with_row_identifiers(table.read(folders_before - folders_after), table_name)
        .join(restored_df, join_keys, "left")
        .filter(~row_struct.eqNullSafe(col("restored")))
        .withColumn("action", action.otherwise("reopened" if is_scd else "restored"))
        .drop("restored")
    )
