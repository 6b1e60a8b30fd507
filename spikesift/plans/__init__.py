"""Detectors, reports and resumable batch runs built from the operators."""
