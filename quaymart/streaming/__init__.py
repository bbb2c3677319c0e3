"""Structured Streaming jobs that update their results incrementally as files land.

Each job stores its checkpoints and tables under `streams/<name>` in its target. When rerun on the same target, it
processes only new files. No job uses a watermark: rows may arrive years late, and results must not depend
on arrival order, batch size or restarts.
"""
