"""Model training. Spark scans the rows, and tasks return only matrices whose size depends on the number of features."""


class NotConverged(ArithmeticError):
    """Raised when a fit reaches its iteration limit without converging, so it has no reliable result."""
