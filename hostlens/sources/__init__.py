"""Readers for landed samples, collector posts, requests, forecasts and the registry."""
