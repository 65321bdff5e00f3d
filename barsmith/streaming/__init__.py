"""Structured Streaming jobs: tick bars, the change gate and the daily run.

Every stream reads its table with an explicit schema, keeps its progress in
a checkpoint folder and writes through ``foreachBatch`` into per-batch
folders, so a replayed batch replaces what it wrote and a restart resumes
after the last committed batch.
"""
