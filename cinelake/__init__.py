"""cinelake: a film-catalogue lakehouse built on PySpark.

Raw weekly deliveries of twelve feeds (films, people, credits, companies, links
and small dimensions) are conformed into typed silver tables partitioned by
drop date, turned into dated gold marts and a finance table, and reported on.
Row changes (update, delete, upsert, merge) and a row history with as-of reads
are DataFrame operators over ordinary Parquet tables.

Subpackages:

- ``sources``   feed declarations and readers for raw tables and deliveries
- ``functions`` column expressions: text parsing, names, labels, money
- ``operators`` relational building blocks: conform, dedupe, dimensions,
                changes, history, ranking, joins, data-quality checks
- ``sinks``     partition replacement, tables and views
- ``plans``     the jobs: silver, ingestion, marts, reports, catalogue queries,
                monitoring, history and change scenarios
- ``streaming`` the streaming film ingestion
"""

__version__ = "0.1.0"
