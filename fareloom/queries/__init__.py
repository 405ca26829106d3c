"""Predefined queries over a data directory. Each is a function taking ``(spark, data_dir)``.

A data directory contains the Parquet tables ``trips``, ``trips_incoming``, ``trips_legacy``,
``zones`` and ``zone_lines``. Queries write any output to a scratch directory; call the jobs in
:mod:`fareloom.plans` and :mod:`fareloom.streaming` to write to persistent locations.

Where a result can be specified exactly, a ``<QUERY>_SQL`` constant next to the function provides a
simple reference implementation in DuckDB SQL, and the tests compare the two results.
"""
