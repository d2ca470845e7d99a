"""Batch jobs and reports for the car-sales warehouse."""
