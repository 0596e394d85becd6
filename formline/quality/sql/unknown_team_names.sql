-- uses: clean_rows, team_spellings
SELECT
    source_column,
    spelling,
    count(*) AS row_count,
    count(kickoff_at) AS dated_rows,
    min(season) AS first_season,
    max(season) AS last_season
FROM clean_rows UNPIVOT (spelling FOR source_column IN (team, opponent))
WHERE spelling NOT IN (SELECT spelling FROM team_spellings)
GROUP BY source_column, spelling
