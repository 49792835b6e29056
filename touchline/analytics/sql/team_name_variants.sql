-- Spellings that share a folded name. Stripping accents equals decomposing them away for Latin script.
WITH spellings AS (
    SELECT team, trim(regexp_replace(lower(strip_accents(team)), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS folded_name,
           count(*) AS mentions
    FROM (
        SELECT unnest([home_team, away_team]) AS team FROM raw_matches
        UNION ALL SELECT team FROM raw_standings
        UNION ALL SELECT team FROM raw_scorers
    )
    WHERE team IS NOT NULL
    GROUP BY team
)
SELECT *, first_value(team) OVER (PARTITION BY folded_name ORDER BY mentions DESC, team) AS preferred_name
FROM spellings
QUALIFY count(*) OVER (PARTITION BY folded_name) > 1
