"""Reusable DataFrame -> DataFrame building blocks the jobs are made of."""
