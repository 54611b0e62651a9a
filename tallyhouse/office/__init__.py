"""Back-office operations: the business calendar, recurring tasks and company accounting."""
