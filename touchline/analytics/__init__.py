"""Analytics on raw tables and payloads: change history, standings, teams, players, entity resolution and sketches."""
