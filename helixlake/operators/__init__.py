"""Table-level operators: validation, manifests, aggregates, reports, warehouse."""
