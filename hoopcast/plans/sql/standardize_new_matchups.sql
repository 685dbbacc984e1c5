-- uses: build_matchup_features
WITH centred AS (
    SELECT league, id, stage,
        coalesce(columns('_diff$'), avg(columns('_diff$')) FILTER (stage = 1) OVER l)
            - avg(columns('_diff$')) FILTER (stage = 1) OVER l
    FROM build_matchup_features
    WINDOW l AS (PARTITION BY league)
)
SELECT league, id, columns('_diff$')
    / if(stddev_pop(columns('_diff$')) FILTER (stage = 1) OVER l < 1e-9, 1,
        stddev_pop(columns('_diff$')) FILTER (stage = 1) OVER l)
FROM centred
WINDOW l AS (PARTITION BY league)
QUALIFY stage = 2
