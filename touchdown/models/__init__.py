"""Landing classifiers: data preparation, nearest neighbours and tuning."""
