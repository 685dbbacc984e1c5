WITH seeded AS (
    SELECT DISTINCT league, season, team_id FROM tourney_seeds
    WHERE season IS NOT NULL AND team_id IS NOT NULL
),
wins AS (
    SELECT league, season, w_team_id AS team_id, count(*) AS wins FROM tourney_results GROUP BY ALL
)
SELECT s.*, appearances.*, coalesce(won.total, 0)::BIGINT AS prior_wins, lost.total AS prior_losses,
    coalesce(won.best, 0) AS best_season_wins
FROM seeded s,
    LATERAL (SELECT count(*) AS prior_appearances, max(season) AS last_appearance FROM seeded
        WHERE league = s.league AND team_id = s.team_id AND season < s.season) appearances,
    LATERAL (SELECT sum(wins) AS total, max(wins) AS best FROM wins
        WHERE league = s.league AND team_id = s.team_id AND season < s.season) won,
    LATERAL (SELECT count(*) AS total FROM tourney_results
        WHERE league = s.league AND l_team_id = s.team_id AND season < s.season) lost
