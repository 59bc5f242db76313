"""Scans of the lake's raw inputs and the frames derived directly from them."""
