-- Runs in the string of each team's results.
WITH histories AS (
    SELECT competition, team, string_agg(result, '' ORDER BY match_date, match_id) AS letters
    FROM $result_games
    WHERE competition IS NOT NULL AND match_date IS NOT NULL
    GROUP BY competition, team
)
SELECT competition, team, length(letters) AS games,
       list_max([length(run) FOR run IN string_split_regex(letters, '[DL]')]) AS longest_winning,
       list_max([length(run) FOR run IN string_split_regex(letters, 'L')]) AS longest_unbeaten,
       list_max([length(run) FOR run IN string_split_regex(letters, '[WD]')]) AS longest_losing,
       letters[-1] AS current_result, length(letters) - length(rtrim(letters, letters[-1])) AS current_length
FROM histories
