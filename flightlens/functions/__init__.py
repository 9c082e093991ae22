"""Column expressions for flight fields, schedules and delays."""
