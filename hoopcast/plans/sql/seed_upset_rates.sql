-- uses: team_seeds
SELECT r.league, least(w.seed_number, l.seed_number) AS better_seed,
    greatest(w.seed_number, l.seed_number) AS worse_seed, count(*) AS games,
    count(*) FILTER (w.seed_number > l.seed_number) AS upsets, upsets / games AS upset_rate,
    avg((w_score::BIGINT - l_score) * sign(l.seed_number - w.seed_number)) AS avg_margin
FROM tourney_results r
JOIN team_seeds w ON w.league = r.league AND w.season = r.season AND w.team_id = w_team_id
JOIN team_seeds l ON l.league = r.league AND l.season = r.season AND l.team_id = l_team_id
WHERE w.seed_number <> l.seed_number
GROUP BY 1, 2, 3
