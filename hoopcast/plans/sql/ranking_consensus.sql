-- uses: daily_ranks
WITH votes AS (
    SELECT season, team_id, system_name, arg_max(ordinal_rank, ranking_day_num) AS vote
    FROM daily_ranks
    WHERE ranking_day_num <= 133
    GROUP BY ALL
)
SELECT season, team_id, count(*) AS system_count, avg(vote) AS mean_rank,
    median(vote::DOUBLE) AS median_rank, min(vote) AS best_rank, max(vote) AS worst_rank
FROM votes
GROUP BY ALL
