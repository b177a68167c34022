"""Scoring of requests and replay batches, with results written to the prediction log."""
