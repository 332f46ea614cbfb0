"""Data quality: pre-write constraints, post-write reconciliations and staging monitors."""
