"""Column-level helpers: reporting periods, lenient number checks, side flags."""
