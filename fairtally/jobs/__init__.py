"""End-to-end jobs that read a source, write tables and return a report. Reruns add no rows."""
