"""DataFrame-to-DataFrame operators: orders, star schema, reports, quality, sketches."""
