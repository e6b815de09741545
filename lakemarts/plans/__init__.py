"""Batch jobs that define table dependencies, build order and write strategies."""
