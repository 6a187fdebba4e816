"""Models trained on stored data. Training writes to a folder that must not exist yet; scoring reads from it."""
