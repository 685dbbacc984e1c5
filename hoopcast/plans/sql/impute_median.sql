-- uses: build_matchup_features
WITH filled AS (
    SELECT league, id, list_count([*columns('_diff$')]) AS given,
        coalesce(columns('_diff$'), median(columns('_diff$')::DOUBLE) OVER (PARTITION BY league))
    FROM build_matchup_features
)
SELECT * EXCLUDE (given), (list_count([*columns('_diff$')]) - given)::INT AS filled_count
FROM filled
