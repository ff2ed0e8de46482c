"""Array kernels that run within a Spark task on a single batch or shard of bounded size."""
