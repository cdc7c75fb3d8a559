"""End-to-end runs of the jobs and reports over a directory of exported tables.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains one Parquet table
per layer (see ``orderflow.sources.tables``) and is treated as read-only. Any writes go to a new scratch
folder, so plans are safe for backfill dry runs and recovery drills.
"""
