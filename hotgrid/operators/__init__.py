"""DataFrame operators: joins, filters, cell statistics, zones, dedup, sketches, components."""
