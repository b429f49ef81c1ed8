"""The star schema for BI tools, and the measures that are evaluated over it."""
