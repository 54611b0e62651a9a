"""Listed companies: exchange trades, the share register and their derived tables."""
