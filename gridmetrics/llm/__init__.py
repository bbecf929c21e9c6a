"""Preparing text for training language models: cleaning, de-duplication, masking, mixing and tokenizing."""
