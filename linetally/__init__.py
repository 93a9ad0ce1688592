"""linetally: batch and streaming analytics over logs and other line-oriented text on Spark."""
