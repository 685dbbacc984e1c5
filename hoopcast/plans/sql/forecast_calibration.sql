-- uses: grade_forecasts
SELECT league, forecaster, least(floor(10 * pred), 9)::INT AS bin_no, count(*) AS graded,
    avg(pred) AS mean_pred, avg(result) AS win_rate, avg(pow(pred - result, 2)) AS brier
FROM grade_forecasts
GROUP BY ALL
