"""DataFrame operators over telemetry, training sets, forecasts and the registry."""
