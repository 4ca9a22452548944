"""Intermediate and incrementally maintained tables on the cluster's shared file system."""
