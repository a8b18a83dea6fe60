"""tidyspark: Spark jobs that turn raw customer, catalog and sales exports into clean,
analysis-ready tables with quarantine files, revenue reports and quality figures.

Subpackages:

* ``functions`` - Column-expression builders (stripping, null tokens, number and date parsing).
* ``sources``   - Readers for the raw tables and raw CSV export lines, and the CSV sink.
* ``operators`` - DataFrame -> DataFrame building blocks (standardisation, quarantine,
  keep-first deduplication, category mapping, reports, record linkage, classification).
* ``plans``     - The end-to-end client, catalog and sales jobs and the analyses built on them.
* ``streaming`` - Incremental (Structured Streaming) versions of the jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "session"]
