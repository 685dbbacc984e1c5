-- uses: tourney_scores
WITH points AS (
    SELECT league, metric, min(value) AS lo, max(value) AS hi,
        stddev_samp(value) * pow(count(*), -0.2) AS h, unnest(range(200))::INT AS point_no
    FROM tourney_scores
    GROUP BY league, metric
    HAVING lo < hi
)
SELECT league, metric, point_no, x,
    avg(exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
FROM (SELECT *, lo + point_no * (hi - lo) / 199 AS x FROM points)
JOIN tourney_scores USING (league, metric)
GROUP BY ALL
