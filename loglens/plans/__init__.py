"""Named jobs and reports, each a function ``(spark, data_dir) -> DataFrame``.

``access``, ``server``, ``ingest``, ``words`` and ``clusters`` hold the jobs;
the ``*_sql`` modules beside them state the exact results in DuckDB SQL for
the tests.
"""
