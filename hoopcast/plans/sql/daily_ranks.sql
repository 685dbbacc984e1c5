-- Each system's rank of a team on each day of publication.
SELECT season, team_id, system_name, ranking_day_num, min(ordinal_rank) AS ordinal_rank
FROM rankings
WHERE columns(*) IS NOT NULL
GROUP BY ALL
