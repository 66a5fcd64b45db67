"""Streaming jobs that incrementally update a stored result as new files arrive in an input table.

Each job processes all new files, stops, and returns its current result. When rerun with the same
``output_dir``, it resumes from its checkpoint with exactly-once semantics.

Watermarks are not used because sales can arrive months late and must still be counted. Results that
grow with the data are therefore stored in Parquet tables rather than in the state store.
"""
