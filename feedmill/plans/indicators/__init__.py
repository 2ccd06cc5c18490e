"""Country-year panels built from the human development (HDI) and economic (WDI) feeds."""
