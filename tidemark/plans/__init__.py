"""Runnable jobs: each takes a Spark session and the folder holding the tables.

Jobs that only read return their result.  Jobs that write state first copy the
state tables into a fresh folder under ``spark.checkpoint.dir`` and work there,
so the source tables stay as they are; they return what reads back.
"""
