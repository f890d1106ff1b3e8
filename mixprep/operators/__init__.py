"""Table-level operators: geography, calibration, hierarchies, budgets, quality, sets."""
