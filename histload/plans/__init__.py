"""Loads: each reads its source, computes the new content of the partitions
it touches, and writes it once."""
