-- uses: tourney_scores
WITH bins AS (
    SELECT league, metric, min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
        max(value) + if(min(value) = max(value), 0.5, 0) AS hi, unnest(range(30))::INT AS bin_no
    FROM tourney_scores
    GROUP BY league, metric
)
SELECT league, metric, bin_no, lo + bin_no * (hi - lo) / 30 AS bin_low,
    lo + (bin_no + 1) * (hi - lo) / 30 AS bin_high,
    count(*) FILTER ((value - lo) * 30 >= bin_no * (hi - lo)
        AND ((value - lo) * 30 < (bin_no + 1) * (hi - lo) OR bin_no = 29)) AS games
FROM bins JOIN tourney_scores USING (league, metric)
GROUP BY league, metric, bin_no, lo, hi
