"""Job functions over a folder of input tables: ``batch`` and ``streams``."""
