"""Training and scoring of per-key and global regression models."""
