"""Prediction and segmentation models trained on the sales history."""

# Effectively disables a solver's iteration limit, so fitting stops on the convergence tolerance.
UNBOUNDED_MAX_ITER = 2**31 - 1
