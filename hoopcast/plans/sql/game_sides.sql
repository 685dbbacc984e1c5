-- Every regular result twice: as its winner saw it, and as its loser did.
SELECT *, 1 AS win_flag, w_team_id AS team_id, l_team_id AS opponent_id,
    w_score::BIGINT AS scored, l_score::BIGINT AS allowed
FROM regular_results WHERE w_team_id IS NOT NULL AND l_team_id IS NOT NULL
UNION ALL
SELECT *, 0, l_team_id, w_team_id, l_score, w_score
FROM regular_results WHERE w_team_id IS NOT NULL AND l_team_id IS NOT NULL
