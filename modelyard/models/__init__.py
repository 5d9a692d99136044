"""Classifiers. Uses MLlib where available; other models are fitted by aggregating statistics over cached row blocks."""
