"""Batch jobs composed from the operators. Each takes and returns DataFrames;
``tallyflow.catalog`` binds them to folders of tables and ``tallyflow.jobs``
to the command line. SQL constants beside a job state its result
for DuckDB over the same tables."""
