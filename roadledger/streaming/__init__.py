"""Structured Streaming jobs that incrementally maintain stored results.

Each takes streaming DataFrames and returns the started query. Reports can arrive months late and must still
count, so no job sets a watermark: the result always matches a batch run over all rows received,
regardless of arrival order or micro-batch boundaries. A job restarted with the
same `StreamRun` resumes from its checkpoint, and replaying a micro-batch is idempotent.
"""
