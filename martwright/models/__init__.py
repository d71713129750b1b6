"""Demand and customer models. Predictive models are trained on historical data and compared with holdout actuals."""
