"""Read source tables and commit multi-table changes atomically."""
