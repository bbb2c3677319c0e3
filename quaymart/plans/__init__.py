"""The batch jobs. Each takes a session and a source, and a target if it stores anything."""
