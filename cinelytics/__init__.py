"""Spark-native analytics for a movie catalogue, its ratings and tags.

Operators live in `cinelytics.operators`, readers and writers in
`cinelytics.sources`, streaming jobs in `cinelytics.streaming`, and ready-made
queries and stored-output jobs in `cinelytics.plans`.
"""
