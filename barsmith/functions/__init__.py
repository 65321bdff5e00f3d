"""Column-level building blocks: windows, smoothing and text helpers."""
