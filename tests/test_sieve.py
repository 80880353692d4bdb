"""Test that steps using the Sieve prefilter stay exact, whether it is sparse or saturated."""

import pytest

from aisleflow.operators import sieve
from aisleflow.operators.sieve import Sieve
from aisleflow.operators.upsert import upsert
from aisleflow.schema import LONG, TEXT, record
from aisleflow.sources.table import Table
from aisleflow.warehouse.dimensions import (
    PRODUCTS,
    prefilter_latest_events,
    get_latest_attributes,
)
from aisleflow.warehouse.inputs import read_valid_deliveries
from aisleflow.warehouse.staging import stage_events, stage_events_low_shuffle
from tests.support import assert_same_rows, event, collect_sorted_rows, make_staged_df


@pytest.fixture(params=[sieve.ADDRESS_BITS, 1], ids=["roomy", "overfull"])
def any_size(request, monkeypatch):
    monkeypatch.setattr(sieve, "ADDRESS_BITS", request.param)


def test_duplicate_filter_splits_rows_without_false_negatives(spark, any_size):
    df = spark.range(1_000).selectExpr(
        "id", "nullif(if(id < 100, id % 50, id), 0) AS key"
    )
    duplicate_filter = Sieve.of_repeats("key", df)
    candidate_rows = collect_sorted_rows(duplicate_filter.caught(df))
    unique_rows = collect_sorted_rows(duplicate_filter.passed(df))
    assert collect_sorted_rows(candidate_rows + unique_rows) == collect_sorted_rows(df)
    assert unique_rows and min(row_id for row_id, _ in unique_rows) >= 100
    assert duplicate_filter.words.count() <= min(50, 2**sieve.ADDRESS_BITS)


def test_upsert_preserves_false_positive_rows(spark, tmp_path, any_size):
    table = Table(spark, str(tmp_path), record(day=TEXT, n=LONG), "day")
    table.append(spark.range(300).selectExpr("'old' AS day", "id AS n"))
    incoming_df = spark.range(250, 500).selectExpr("'new' AS day", "int(id) AS n")
    assert upsert(table, incoming_df, "n", arranged=True) == 50
    assert_same_rows(
        table.read(), [("old" if n < 250 else "new", n) for n in range(500)]
    )


def test_low_shuffle_staging_matches_standard_staging(spark, dataset, any_size):
    valid_df = read_valid_deliveries(spark, dataset)
    assert_same_rows(stage_events_low_shuffle(valid_df), stage_events(valid_df))


def test_latest_event_prefilter_reduces_candidates_and_keeps_ties(spark, any_size):
    rows = [
        event(f"e{n:03}", n // 10, product_id=f"p{n % 5}", price=n)
        for n in range(1_000)
    ]
    for product_id in ("p0", "timeless", None):
        rows.append(
            event(
                f"z{product_id}",
                0,
                product_id=product_id,
                price=-1,
                event_timestamp=None,
            )
        )
    candidates_df = prefilter_latest_events(make_staged_df(spark, rows), PRODUCTS)
    expected = [(f"p{n % 5}", float(n)) for n in range(995, 1_000)] + [
        ("timeless", -1.0)
    ]
    assert (
        collect_sorted_rows(
            get_latest_attributes(candidates_df, PRODUCTS), "product_id", "price"
        )
        == expected
    )
    assert 11 <= candidates_df.count() < 50
