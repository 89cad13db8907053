"""The sales warehouse: a star schema with slowly changing dimensions, plus its loads, quality checks and reports."""
