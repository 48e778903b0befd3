"""Distributed algorithms shared by the operators. None sends an unbounded group to one task."""
