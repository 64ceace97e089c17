"""Readers and writers for rating files, model files, snapshots and incrementally updated tables."""
