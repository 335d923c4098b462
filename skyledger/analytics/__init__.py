"""Reports over clean readings: roll-ups, time series, maps and sketches."""
