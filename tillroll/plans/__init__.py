"""Batch jobs that publish and update tables. Every job is safe to rerun after an interruption."""
