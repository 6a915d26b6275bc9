"""Query plans that apply operators to the input tables for given dates, without writing output."""
