"""All jobs and reports, exposed as functions that take ``(spark, data_dir)`` and return the result.

``data_dir`` is a folder of input tables; see ``shelfcast.sources.tables.Tables``. The functions
use the default calendar from ``shelfcast.config`` and write any job output to a new folder under
``spark.checkpoint.dir``. For other date ranges or persistent outputs, call the jobs directly.

The ``sql`` folder contains plain DuckDB SQL versions of the exact queries, as their specification.
"""
