"""Evaluation jobs for logged model outputs."""
