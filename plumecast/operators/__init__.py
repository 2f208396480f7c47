"""DataFrame-to-DataFrame operators. They take their keys, columns and thresholds as arguments."""
