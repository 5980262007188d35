"""Spark jobs that turn monthly archives of public personnel and payroll CSV files into curated tables.

Layout:

* ``functions``  column expressions (digit cleaning, decimal-comma amounts, file-name periods, dates, text folding)
* ``sources``    readers: the line store, landed CSV scans, archive fetching and unpacking, file landing
* ``operators``  reusable DataFrame-to-DataFrame steps: renames, filters, table writes, statistics, graph labels
* ``plans``      named jobs over a directory of tables: loads, refreshes and analytics
* ``streaming``  Structured Streaming jobs over landed files and publications
"""

from monthly_lake.specs import PAYROLL, REGISTER, REMARKS, DatasetSpec

__all__ = ["DatasetSpec", "PAYROLL", "REGISTER", "REMARKS"]
