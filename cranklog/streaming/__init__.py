"""Structured Streaming jobs over landing tables.

List rows and refresh payloads land as files; these jobs read them with
``readStream`` and keep their results current as micro-batches arrive.
Every query has its own checkpoint folder, so a restart resumes from the
last committed batch; results are written by ``foreachBatch`` into folders
keyed by batch id, so a replayed batch overwrites its own output and the
final table never counts a batch twice.
"""
