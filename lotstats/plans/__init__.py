"""End-to-end jobs. Each takes a session and the folder of the lot tables and returns a DataFrame."""
