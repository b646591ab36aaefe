"""End-to-end jobs built from the operators: comparison, client lists, backfill, daily run."""
