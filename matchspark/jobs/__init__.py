"""Batch jobs. Each reads from input paths, writes to output paths, and is safe to rerun."""
