"""Structured Streaming jobs that incrementally update tables as captures arrive.

Each job processes the available data in several micro-batches and then stops. Its checkpoint is
stored in the output directory, so the next run with that directory resumes where the previous one
finished or failed.

Captures can arrive days late and must never be dropped, so there are no watermarks and state is
retained indefinitely. Use the RocksDB state store on a cluster, as the CLI does.
"""
