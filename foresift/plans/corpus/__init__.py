"""Jobs for processing documents, conversations and their embeddings."""
