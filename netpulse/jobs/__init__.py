"""Ready-to-run jobs over the service's tables.

Each job takes a SparkSession and the folder that holds the raw tables and
returns a DataFrame; the heavy lifting lives in ``netpulse.operators`` and
``netpulse.plans``. Where a job's result can be stated in SQL, a DuckDB query
over the same tables sits next to it as ``<JOB>_SQL`` and the tests compare
the two.
"""
