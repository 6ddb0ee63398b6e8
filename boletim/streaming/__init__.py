"""Structured Streaming jobs over the message topics and the extract folder.

Every stream keeps its progress in a checkpoint folder, so a restart
resumes after the last committed micro-batch: nothing is lost or repeated.
Outputs are written per micro-batch into ``batch_id=N`` folders with
overwrite, so a replayed batch replaces its own output instead of adding
to it.
"""
