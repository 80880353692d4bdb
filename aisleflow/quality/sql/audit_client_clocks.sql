SELECT
    client_id,
    count(*) AS deliveries,
    count(*) FILTER (delay_ms < 0) AS ahead_deliveries,
    max(-delay_ms) FILTER (delay_ms < 0) AS max_ahead_ms,
    count(*) FILTER (delay_ms > 365 * 86400000::BIGINT) AS reset_deliveries
FROM deliveries
GROUP BY client_id
HAVING ahead_deliveries > 0 OR reset_deliveries > 0
