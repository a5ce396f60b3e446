"""Forecasting, classification and segmentation models for loan and customer data."""
