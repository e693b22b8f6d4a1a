"""Built-in jobs for the shop's data feeds.

A function taking ``(spark, tables)`` computes its result from a directory of archived feeds (see
``sources.tables``). Where the result can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant
is the DuckDB reference query that the tests compare the function against.

A function named ``<name>_live`` builds a streaming job. Its stream parameters are named after the
feeds they consume. The archive functions produce streaming results by replaying these jobs.
"""
