"""Data quality: the check suite, the rows that fail checks, and cross-table audits."""
