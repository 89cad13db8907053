"""Public-safety pipeline: publishes open-data files as messages, then builds keyed tables and aggregates from them."""
