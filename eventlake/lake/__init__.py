"""Checkpointed lake exports and lake table maintenance."""
