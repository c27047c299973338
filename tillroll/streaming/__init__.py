"""Structured Streaming jobs: incremental CSV ingest and streaming store revenue.

Both keep their progress in a checkpoint folder, so a stopped job resumes
where it left off: files already committed are not read again and records
already counted are not counted twice.
"""
