"""Data sources and sinks: tables, files, databases and the market API."""
