"""Synthetic banking test data of any size, either clean or with known defects."""
