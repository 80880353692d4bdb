"""Test that approximate queries stay within their error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right

from aisleflow.analytics import queries, sessions
from tests.support import (
    ask,
    assert_same_rows,
    event,
    collect_sorted_rows,
    make_staged_df,
)


def assert_estimates(result_df, exact_rows: list[tuple], key_columns: int) -> None:
    estimates = {
        row[:key_columns]: row[key_columns:] for row in collect_sorted_rows(result_df)
    }
    assert estimates.keys() == {row[:key_columns] for row in exact_rows}
    for row in exact_rows:
        for estimate, count in zip(
            estimates[row[:key_columns]], row[key_columns:], strict=True
        ):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_approx_funnel(spark, dataset):
    exact_sql = """
        SELECT utm_source, count(DISTINCT session_id),
            count(DISTINCT session_id) FILTER (event_name = 'view_item'),
            count(DISTINCT session_id) FILTER (event_name = 'add_to_cart'),
            count(DISTINCT session_id) FILTER (event_name = 'purchase')
        FROM loaded_events JOIN user_versions USING (client_id)
        WHERE valid_to IS NULL GROUP BY ALL"""
    assert_estimates(
        queries.approx_funnel(spark, dataset), ask(dataset, exact_sql), key_columns=1
    )


def test_approx_weekly_reach(spark, dataset):
    exact_sql = """
        SELECT date_trunc('week', event_time)::DATE, utm_source, count(DISTINCT event_time::DATE),
            count(DISTINCT user_id), count(DISTINCT session_id)
        FROM clean GROUP BY ALL"""
    estimates_df = queries.approx_weekly_reach(spark, dataset)
    assert_estimates(estimates_df, ask(dataset, exact_sql), key_columns=3)


def test_approx_delay_quantiles(spark, dataset):
    exact_sql = """
        SELECT arrived_at::DATE, device_category,
            list_sort(list(epoch_us(arrived_at) // 1000 - event_timestamp))
        FROM shop_events GROUP BY 1, 2"""
    delays_by_group = {
        (day, device): delays for day, device, delays in ask(dataset, exact_sql)
    }
    result = queries.approx_delay_quantiles(spark, dataset).collect()
    assert len(result) == len(delays_by_group)
    for row in result:
        delays = delays_by_group[row[:2]]
        assert (row.deliveries, row.max_ms) == (len(delays), delays[-1])
        assert row.p50_ms <= row.p95_ms <= row.p99_ms
        for quantile, value in [
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ]:
            ranks = range(
                bisect_left(delays, value) + 1, bisect_right(delays, value) + 1
            )
            assert (
                min(abs(r - quantile * len(delays)) for r in ranks)
                <= 0.002 * len(delays) + 1
            )


def test_approx_heavy_keys(spark, dataset):
    exact_sql = """
        SELECT name, value, count(*)
        FROM (UNPIVOT shop_events ON user_id, client_id, ip_address, product_id) GROUP BY ALL"""
    counts = {(name, value): count for name, value, count in ask(dataset, exact_sql)}
    [(num_rows,)] = ask(dataset, "SELECT count(*) FROM shop_events")
    estimates = {
        row[:2]: row[2] for row in queries.approx_heavy_keys(spark, dataset).collect()
    }
    assert {
        key for key, count in counts.items() if count >= 0.005 * num_rows
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            counts[key] >= 0.004 * num_rows
            and abs(estimate - counts[key]) <= 0.001 * num_rows
        )


def test_sample_keeps_all_events_for_ten_percent_of_sessions(spark, dataset):
    result = queries.sample_sessions(spark, dataset).collect()
    sampled_ids = {row.session_id for row in result}
    staged_rows = ask(
        dataset,
        "SELECT event_id, session_id, user_id, event_time, event_name FROM staged",
    )
    assert_same_rows(result, [row for row in staged_rows if row[1] in sampled_ids])
    num_sessions = len({row[1] for row in staged_rows})
    assert (
        abs(len(sampled_ids) - num_sessions / 10) <= 1.5 * math.sqrt(num_sessions) + 1
    )


def test_sample_depends_only_on_session_id(spark):
    def sample_session_ids(prefix: str, event_name: str) -> list[tuple]:
        rows = [
            event(f"{prefix}{n}", n, event_name, session_id=f"s{n}") for n in range(300)
        ]
        return collect_sorted_rows(
            sessions.sample(make_staged_df(spark, rows)), "session_id"
        )

    assert (
        sample_session_ids("a", "page_view")
        == sample_session_ids("b", "purchase")
        != []
    )
