"""Bronze, silver and gold layers on Spark for a catalogue ingested as JSON snapshots."""
