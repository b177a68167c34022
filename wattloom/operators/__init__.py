"""Reusable DataFrame transformations for the jobs in `wattloom.plans`."""
