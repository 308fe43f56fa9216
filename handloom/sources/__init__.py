"""Table readers with declared schemas, and the run store that publishes tables together."""
