"""Readers and writers for topics, the lake and the tables maintained by jobs."""
