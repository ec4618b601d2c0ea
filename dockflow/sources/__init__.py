"""Reading feeds with their declared schemas and the table layout of a
warehouse root (raw, clean and published layers)."""
