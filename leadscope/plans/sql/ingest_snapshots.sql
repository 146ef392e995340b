-- ingest_snapshots: final SELECT over the common table expressions of archive_facts.sql.
SELECT * FROM facts
