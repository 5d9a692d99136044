"""Reinforcement learning log analysis: episodes, action values and group-relative policy updates."""
