"""Neural forecasters trained data-parallel on Spark: samples stay on the executors, and only
weights (broadcast) and summed updates (reduced in chunks) cross the network."""
