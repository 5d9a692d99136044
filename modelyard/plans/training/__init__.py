"""Jobs for training and comparing classifiers and for processing training run requests."""
