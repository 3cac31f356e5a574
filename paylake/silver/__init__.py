"""Silver layer: one standardized, valid row per entity, plus rejected rows with reason codes."""
