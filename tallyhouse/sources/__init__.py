"""Data sources and sinks: stored tables, landed files, the warehouse and exports."""
