"""Generic DataFrame transformations with no rental-specific logic, used to compose the jobs in ``plans``."""
