"""Output sinks: the console, report files and incrementally updated tables."""
