"""Continuous versions of the jobs: watermarks, append-mode sinks and checkpoints."""
