"""Analyst reports on spend, clients, merchants and payment risk."""
