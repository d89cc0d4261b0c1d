"""DataFrame-to-DataFrame operators over log frames, cells and positions."""
