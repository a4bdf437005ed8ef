"""Row-level column expressions that never trigger a shuffle."""
