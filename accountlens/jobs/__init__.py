"""Batch jobs: each reads its sources, applies the plans and publishes results to a folder."""
