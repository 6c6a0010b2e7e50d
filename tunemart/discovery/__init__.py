"""Song and artist affinity, mined from listening sessions."""
