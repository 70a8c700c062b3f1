"""Data quality audits for issues the jobs tolerate: data loss, duplicates, orphans and drift."""
