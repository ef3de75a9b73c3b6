"""tallyflow: word, log, message and reach analytics on Spark DataFrames.

The package is organised by role:

* ``functions``  column expressions (tokenizers, cleaning, decoding, report formats)
* ``sources``    readers for tables, text files, file streams and broker topics
* ``sinks``      writers for tab-separated counts, dated log outputs, snapshots and topics
* ``operators``  reusable DataFrame operators (counting, ordering, graph lookups, sketches, user code)
* ``plans``      the batch jobs built from those operators, each with DuckDB SQL stating its result
* ``streaming``  the continuous jobs, their checkpoints and the published totals tables
* ``catalog``    every job bound to a folder of Parquet tables, by name
* ``jobs``       command-line entry points
"""

__version__ = "0.1.0"
