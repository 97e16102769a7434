"""Incremental reporting, audits and models for job-advertising events, on PySpark."""
