-- uses: grade_forecasts
WITH ranked AS (
    SELECT *, (rank() OVER by_pred + count(*) OVER by_pred) / 2 AS mid_rank
    FROM grade_forecasts
    WINDOW by_pred AS (PARTITION BY league, forecaster ORDER BY pred)
)
SELECT league, forecaster, count(*) AS graded, avg(correct::INT) AS accuracy,
    avg(-ln(greatest(if(result = 1, pred, 1 - pred), 1e-15))) AS log_loss,
    (sum(mid_rank * result) - sum(result) * (sum(result) + 1) / 2)
        / nullif(sum(result) * sum(1 - result), 0) AS roc_auc
FROM ranked
GROUP BY ALL
