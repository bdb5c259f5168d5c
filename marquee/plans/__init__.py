"""The named jobs: extracts, entity loads, reports, views and pipelines."""
