"""Team strength from match results: Elo, schedule-adjusted ratings and fixture graph metrics."""
