"""Attention analysis: compare parliamentary and video activity over time."""
