WITH cells AS (
    SELECT 'regular_results' AS dataset, league AS variant_name,
        [unpack(columns(*)::VARCHAR)] AS texts FROM regular_results
    UNION ALL SELECT 'teams', league, [unpack(columns(*)::VARCHAR)] FROM teams
    UNION ALL SELECT 'team_conferences', league, [unpack(columns(*)::VARCHAR)] FROM team_conferences
    UNION ALL SELECT 'seasons', league, [unpack(columns(*)::VARCHAR)] FROM seasons
    UNION ALL SELECT 'regular_box_scores', league, [unpack(columns(*)::VARCHAR)]
        FROM box_scores WHERE phase = 'regular'
    UNION ALL SELECT 'rankings', 'M', [unpack(columns(*)::VARCHAR)] FROM rankings
    UNION ALL SELECT 'submission_template', stage::VARCHAR, [unpack(columns(*)::VARCHAR)]
        FROM submission_template
)
SELECT dataset, variant_name, count(*) AS row_count,
    sum(len(texts) - list_count(texts))::BIGINT AS null_cells
FROM cells
GROUP BY ALL
