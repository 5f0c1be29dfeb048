"""Batch jobs that write to the warehouse: loads, deliveries, publishing and maintenance."""
