"""Direction classifiers, their validation, calibration and diagnostics."""
