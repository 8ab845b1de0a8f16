"""Table writers that allow a run to be interrupted and retried at any point."""
