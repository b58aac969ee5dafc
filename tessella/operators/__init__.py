"""Table operators: matrix products, balanced joins, record joins and aggregates."""
