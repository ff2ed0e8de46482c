"""Federal elections: results by area, group and vote type, consistency checks, seat allocation."""
