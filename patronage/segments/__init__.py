"""Recency, frequency and monetary (RFM) segmentation: segment membership, value and transitions."""
