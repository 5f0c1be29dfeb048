"""Read-only data quality reports for staged files, incoming deliveries and stored tables."""
