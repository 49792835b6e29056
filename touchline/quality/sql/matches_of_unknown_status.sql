-- Matches whose status is none of the nine known ones.
SELECT * FROM raw_matches
WHERE status NOT IN (
    'SCHEDULED', 'TIMED', 'IN_PLAY', 'PAUSED', 'FINISHED', 'SUSPENDED', 'POSTPONED', 'CANCELLED', 'AWARDED'
)
