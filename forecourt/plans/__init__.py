"""End-to-end jobs and runnable queries.

``forecourt.plans.queries`` holds one function per published query.  Each
takes a session and the folder holding the raw Parquet tables, reads what it
needs with declared types and returns the result DataFrame.
``forecourt.plans.jobs`` holds the batch jobs that write tables.
"""
