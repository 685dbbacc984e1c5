-- uses: label_matchups
SELECT league, season, count(*) AS matchups, count(*) FILTER (result = 1) AS wins,
    count(*) FILTER (result = 0) AS losses, count(*) FILTER (result IS NULL) AS unlabelled,
    count(result) / count(*) AS coverage, avg(result) AS win_share, classes = 2 AS league_trainable
FROM label_matchups
JOIN (SELECT league, count(DISTINCT result) AS classes FROM label_matchups GROUP BY ALL)
    USING (league)
GROUP BY ALL
