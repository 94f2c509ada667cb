"""Batch jobs that populate the lake: bronze, silver, change labels, gold and history."""
