"""Incremental jobs: event tables and cohorts kept current as rows arrive."""
