"""Execution patterns shared by operators: scratch tables, global row numbering and skew-resistant joins."""
