"""The batch jobs that move records from the source to bronze, silver, gold and the report."""
