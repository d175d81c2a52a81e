"""Warning category for model fits that fail to converge."""


class ConvergenceError(RuntimeWarning):
    """A fit reached its iteration limit, so its result may still be far from the optimum."""
