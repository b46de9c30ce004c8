"""Data sources and sinks: input tables, the bronze archive and versioned tables."""
