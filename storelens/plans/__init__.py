"""The analyses, as lazy DataFrame functions with their scope as parameters.

Each analysis has a reference SQL statement beside it (``*_SQL``), written
independently in plain join-and-distinct form over the raw tables; the tests
run it in DuckDB and compare.
"""
