"""Sources and sinks: typed table readers, schedule CSV parsing, the pick store."""
