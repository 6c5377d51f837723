"""Jobs for capacity planning, load forecasting and monitoring of the change feed."""
