"""Retail sales reports by product, time period and client."""
