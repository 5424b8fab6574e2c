"""Structured Streaming jobs.

Each job reads input tables as file streams, incrementally updates an output table and returns that
table. Rerunning with the same ``output_dir`` resumes from the checkpoint. Transactions can arrive
months late and must still be included, so no job sets a watermark. State is kept per key, never per
event.
"""
