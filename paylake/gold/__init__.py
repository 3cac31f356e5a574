"""The gold layer: the payments star schema and the measures used in reports."""
