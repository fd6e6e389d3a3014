"""Batch reports and jobs.

Each takes a session and the folder of input tables. Jobs also take the folder they write to.
A module ``x_sql`` states the results of module ``x`` in DuckDB SQL, which the tests compare with.
"""
