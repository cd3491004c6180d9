"""Feature families for the customer activity table, and their shared cleaned inputs."""
