"""The transform layer: staging views, per-team match rows, league tables and team form."""
