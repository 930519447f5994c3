"""Composed jobs: each reads the input tables of a data folder and returns one DataFrame.

Every job takes ``(spark, base_dir)`` where ``base_dir`` holds one Parquet dataset per
table. Jobs that write (exports, warehouse tables, caches) write below
:func:`inciforge.session.output_root`, each run in a new folder.
"""
