"""Analytics over weather observations and renewable-energy potential, on Spark."""
