"""Batch jobs that load payments from staging through the star schema into the data marts and the wide table."""
