"""Named query definitions and their batch and streaming implementations."""
