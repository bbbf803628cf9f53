"""Batch jobs that write data: publishing, loading, log maintenance and the end-to-end pipeline."""
