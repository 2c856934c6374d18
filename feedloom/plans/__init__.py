"""Preconfigured job runs against a dataset directory or a live deployment.

Every public function takes ``(spark, inputs)`` and returns the job's result. Inputs are read-only; job output is
written to a fresh scratch directory. Where the result can be expressed in SQL, a ``<NAME>_SQL`` constant next to the
function holds the equivalent DuckDB query, and the tests check that the two results match.
"""
