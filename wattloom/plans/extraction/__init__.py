"""Extraction: plan API calls from requests and land the responses as JSON Lines."""
