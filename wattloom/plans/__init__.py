"""The jobs, by stage of the flow.

In each package, `queries.py` holds the ready-made entry points, which take a session and a data
folder. The other modules do the work on DataFrames and tables that the caller supplies. A `.sql`
file states in DuckDB's dialect what the query of the same name returns; the tests compare the two.
"""
