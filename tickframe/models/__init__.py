"""Model fitting and search over full return histories."""
