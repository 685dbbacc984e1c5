-- uses: game_sides
SELECT * FROM game_sides WHERE season IS NOT NULL AND scored IS NOT NULL AND allowed IS NOT NULL
