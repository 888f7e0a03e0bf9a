"""Batch jobs that read sources, apply operators and write a store or an export."""
