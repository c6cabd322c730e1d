"""DataFrame operators: rescue, quality, dimensions, incremental loads, layout and flows."""
