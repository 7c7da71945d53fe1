"""Batch jobs that read raw files or tables and write reports and models to folders."""
