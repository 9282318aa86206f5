"""ML and heuristic scores. Features use native aggregates and windows; training uses MLlib."""
