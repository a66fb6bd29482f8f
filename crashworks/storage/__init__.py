"""Scratch storage and commit logs on the cluster's shared file system."""
