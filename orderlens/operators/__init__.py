"""Per-order rules, windowed aggregates, late-data replay, reports and intake."""
