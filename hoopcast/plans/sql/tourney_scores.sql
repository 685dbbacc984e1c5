-- Each tournament game's winning score and win margin.
SELECT * FROM (
    SELECT league, unnest(['w_score', 'win_margin']) AS metric,
        unnest([w_score, w_score::BIGINT - l_score]) AS value
    FROM tourney_results
)
WHERE value IS NOT NULL
