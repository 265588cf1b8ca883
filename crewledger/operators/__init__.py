"""Shared DataFrame operators, all safe to use on heavily skewed keys."""
