"""Detectors and analyses, implemented as DataFrame transformations."""
