"""Text datasets: tokenisation and classification."""
