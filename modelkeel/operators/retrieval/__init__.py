"""Chunking, embedding and searching documents."""
