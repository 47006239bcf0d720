"""PM2.5 models: random forests on Spark MLlib, and small linear baselines."""
