"""Execution patterns shared by the operators: checkpoints, loops, edge layout and skew handling."""
