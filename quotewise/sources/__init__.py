"""Readers: trade tables, raw trade-report drops, request lines, static lists."""
