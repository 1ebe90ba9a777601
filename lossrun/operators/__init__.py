"""Claims business logic, implemented as DataFrame transformations."""
