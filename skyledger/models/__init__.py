"""Statistical models of the readings, fitted and scored on the cluster."""
