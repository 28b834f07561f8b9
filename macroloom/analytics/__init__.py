"""Analytics on the raw tables and marts: dashboards, prices, rates, currencies and surveys."""
