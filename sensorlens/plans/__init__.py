"""Batch jobs: each reads its inputs, writes to an output folder and reports on the result."""
