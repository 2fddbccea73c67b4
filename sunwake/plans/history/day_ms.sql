-- The start of the UTC day of the timestamp.
timestamp - (timestamp % 86400000 + 86400000) % 86400000
