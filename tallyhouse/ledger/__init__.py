"""Unlisted companies' holders, share transfers and rights issues, and shareholder meetings."""
