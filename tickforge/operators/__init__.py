"""DataFrame operators: each takes and returns a DataFrame and adds no I/O."""
