"""Tests for the training-data operators. All texts, addresses and labels are synthetic."""
