"""Statistical models of returns, volume and trading behaviour."""
