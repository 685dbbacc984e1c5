"""Streaming jobs.

Each job processes all available files, stops, and returns its stored result. When restarted with
the same `out_dir`, it resumes from its checkpoint. Game results can arrive a year late and must
still be counted, so no job sets a watermark; unbounded state is kept in Parquet tables.
"""
