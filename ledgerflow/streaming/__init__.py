"""Structured Streaming jobs: the batch operators applied to arriving rows.

Each job runs with a checkpoint folder, so a restart resumes where it stopped, and writes its
outputs so that a replayed micro-batch changes nothing (batch-keyed overwrites, commit markers
or de-duplication state).
"""
