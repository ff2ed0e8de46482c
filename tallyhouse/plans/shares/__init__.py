"""Trends and models of party vote shares (in percent) per district and election."""
