"""Sources and sinks: landing tables, raw JSON lines, JSON zone storage, catalog."""
