"""Structured Streaming jobs that read from landing directories.

Polls can arrive weeks late and must still be processed, so no job uses a watermark. Each job produces
the same tables regardless of arrival order, batch size, duplicates or restarts.
"""
