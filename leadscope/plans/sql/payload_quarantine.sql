-- payload_quarantine: final SELECT over the common table expressions of archive_facts.sql.
SELECT response_id, file_name, http_status, reason FROM decoded WHERE reason IS NOT NULL
