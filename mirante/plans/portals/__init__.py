"""Extracts links, endpoints and records from the downloaded pages and API responses of statistics portals."""
