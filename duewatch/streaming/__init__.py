"""Structured Streaming jobs, one per module.

Each module exposes `start(run)`, which starts or resumes the job, and `result(run)`, which reads
its current output. See `runner.StreamRun` for the directory layout.
"""
