"""Projection, attribution, segmentation and forecasting models fitted on the shop's tables."""
