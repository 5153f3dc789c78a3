"""Column expressions: text cleaning, hashtags, timestamps, distributions, labels, payload checks."""
