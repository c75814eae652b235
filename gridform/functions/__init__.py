"""Column-level helpers: null rules, number parsing, kickoff time, flags."""
