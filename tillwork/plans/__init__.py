"""Utilities for building skew-resistant, fault-tolerant query plans on large clusters."""
