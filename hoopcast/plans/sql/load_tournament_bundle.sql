WITH counts AS (
    SELECT l.league,
        (SELECT count(*) FROM tourney_results WHERE league = l.league) AS results,
        (SELECT count(*) FROM box_scores WHERE league = l.league AND phase = 'tourney') AS detailed,
        (SELECT count(*) FROM tourney_seeds WHERE league = l.league) AS seeds,
        (SELECT count(*) FROM tourney_slots WHERE league = l.league) AS slots
    FROM (VALUES ('M'), ('W')) l(league)
)
SELECT league, unnest(['results', 'detailed', 'seeds', 'slots']) AS member_name,
    unnest([results, detailed, seeds, slots]) AS row_count,
    least(results, detailed, seeds, slots) > 0 AS bundle_valid
FROM counts
