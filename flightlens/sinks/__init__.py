"""Writers for text reports, keyed tables and the remote serving database."""
