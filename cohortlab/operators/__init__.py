"""Generic DataFrame operators: pipeline stages, statistics, profiles and metrics."""
