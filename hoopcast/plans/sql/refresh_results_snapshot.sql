WITH requests AS (
    SELECT league, unnest([1, 2, 3, 4, 5]) AS request_no,
        unnest(['2025-01-15', '2025-01-15', '2025-01-16', '2025-01-16', '2026-01-01']) AS read_on
    FROM (SELECT DISTINCT league FROM regular_results)
)
SELECT q.league, request_no, request_no IN (2, 4) AS from_snapshot,
    count(row_no) AS row_count, max(row_no) AS last_row_no
FROM requests q
LEFT JOIN regular_results r
    ON r.league = q.league AND epoch_us(loaded_at) <= epoch_us(read_on::TIMESTAMP)
GROUP BY ALL
