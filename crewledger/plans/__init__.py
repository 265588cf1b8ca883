"""Multi-stage jobs that commit after each stage and can resume after an interruption."""
