"""Distributed operators shared by the jobs: rollups and period range sums."""
