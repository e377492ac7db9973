"""End-to-end jobs and sinks over a folder of tables."""
