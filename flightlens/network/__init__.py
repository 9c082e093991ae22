"""Graph algorithms on the route network, implemented as iterative joins and aggregations."""
