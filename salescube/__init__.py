"""salescube: retail sales reporting over a star schema, on Spark DataFrames.

The package reads a sales fact with calendar, store and product dimensions,
types the landed text leniently, and totals revenue and units per segment
(year, channel, division, gender, category) as flat yearly rows or nested
52-week documents, plus audits, analyses, incremental loads and streaming
versions of the report.
"""

__version__ = "0.1.0"
