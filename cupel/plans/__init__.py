"""Loads that span several layers."""
