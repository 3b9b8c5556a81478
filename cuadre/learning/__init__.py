"""Cross-workbook models: seasonality, forecasts, client returns, prices, categories, segments."""
