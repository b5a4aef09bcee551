"""DataFrame-to-DataFrame operators over readings, index rows and predictions."""
