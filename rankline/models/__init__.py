"""Ranking models whose training and scoring run inside Spark tasks.

Parameters are small named NumPy arrays. Spark partitions the samples into
shards; each task runs mini-batch Adam on its shard with NumPy, and the
parameter changes are averaged across shards once per round. Scoring is a
pure forward pass per Arrow batch, so a row's score never depends on the
other rows, the batch size or the partitioning.
"""
