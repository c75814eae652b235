-- Returning usage: keys plus the usage columns.
SELECT season, team, usage, passing_usage, receiving_usage, rushing_usage FROM returning_usage
