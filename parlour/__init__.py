"""parlour: branch-scoped reporting, intake and stock jobs for a multi-branch
funeral service business, written as Spark DataFrame and Structured
Streaming jobs.

Sub-packages:

* ``sources``   typed table reads, snapshots, database import, media listings
* ``functions`` column expressions (text folding, cleaning, JSON, dates, scope)
* ``operators`` reports, listings, intake rules, stock changes, data checks
* ``plans``     jobs that wire operators to stored tables and write results
* ``streaming`` the continuously running counterparts of the batch jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
