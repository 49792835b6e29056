"""End-to-end warehouse jobs: the daily refresh, backlog processing, and quality-gated and incremental builds."""
