SELECT league, w_loc, count(*) AS games,
    count(*) / sum(count(*)) OVER (PARTITION BY league) AS share,
    (row_number() OVER (PARTITION BY league ORDER BY count(*) DESC, w_loc))::INT AS place
FROM regular_results
WHERE w_loc IS NOT NULL
GROUP BY league, w_loc
