"""Batch jobs that read and write storage: the cold layer and lake maintenance."""
