"""Reading tables and text, CSV records, file sinks and stored tables."""
