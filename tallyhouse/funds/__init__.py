"""Investment funds and bonds: prices, returns, portfolios and their limits."""
