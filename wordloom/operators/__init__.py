"""Lazy DataFrame operators: current lines, frequencies, rankings, statistics,
user-code operators, features, sketches, generators and the file registry."""
