"""roadops: PySpark jobs for a city traffic department's data.

Radar counts, controller states, incident feeds and traffic-study files become keyed
tables; record tables are reconciled through change sets, upserts and patches; signal
locations are enriched with grid-keyed spatial joins; results are published in batch or
with Structured Streaming.  Jobs are plain functions over DataFrames.
"""

__version__ = "0.1.0"
