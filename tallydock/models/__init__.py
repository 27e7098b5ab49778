"""Statistical models of the loaded counts, used to estimate the expected values of a delivery."""
