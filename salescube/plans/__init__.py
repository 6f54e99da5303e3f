"""End-to-end jobs: reports, audits, analyses and incremental loads.

Every job takes a ``SparkSession`` and the base location of its inputs and
returns a DataFrame; jobs that deliver files also write them.
"""
