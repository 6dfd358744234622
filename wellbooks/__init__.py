"""wellbooks: oil-and-gas revenue, ownership, royalty and master-data jobs on Apache Spark.

The package is organised by layer:

* ``sources``   reading the raw tables and writing result tables (overwrite, append,
                month replacement, audit events, quarantine).
* ``functions`` column expressions used by many jobs (code normalisation, month
                arithmetic, unit conversion, identifier formatting).
* ``operators`` reusable DataFrame operators Spark lacks as a single call: as-of
                interval joins, effective-dated history changes, upserts, proration,
                balancing entries and distributed global numbering.
* ``plans``     the business jobs, each a pure function of DataFrames plus a
                ``run_*`` entry that reads the tables from a folder.
* ``streaming`` Structured Streaming versions of the revenue totals and the well
                master-data writeback.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming", "session"]
