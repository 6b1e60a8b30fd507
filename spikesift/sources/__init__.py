"""Reading and writing series, points and result tables."""
