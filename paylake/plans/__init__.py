"""Jobs that load, build, correct and refresh a stored warehouse."""
