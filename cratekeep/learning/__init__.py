"""Models that predict missing metadata and suggest actions for pending curator decisions.

All models are deterministic regardless of how the input is partitioned.
"""
