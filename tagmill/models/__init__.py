"""Models trained on stored facts: daily profiles, forecasts, risks and joint behaviour."""
