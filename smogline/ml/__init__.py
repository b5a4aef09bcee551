"""Model training, prediction and explanation on MLlib."""
