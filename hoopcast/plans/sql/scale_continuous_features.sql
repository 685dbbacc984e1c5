-- uses: build_team_seasons, shooting_efficiency, strength_of_schedule
WITH features AS (
    SELECT league, season, team_id, seed_number, point_diff AS win_margin, e.shooting_efficiency,
        sos_rating
    FROM build_team_seasons
    LEFT JOIN shooting_efficiency e USING (league, season, team_id)
    LEFT JOIN strength_of_schedule USING (league, season, team_id)
)
SELECT league, season, team_id, seed_number,
    (columns('margin|efficiency|rating') - avg(columns('margin|efficiency|rating')) OVER l)
        / if(stddev_pop(columns('margin|efficiency|rating')) OVER l < 1e-9, 1,
            stddev_pop(columns('margin|efficiency|rating')) OVER l)
FROM features
WINDOW l AS (PARTITION BY league)
