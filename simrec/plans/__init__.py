"""Composite jobs: model builds, request answering and the catalog-wide reports."""
