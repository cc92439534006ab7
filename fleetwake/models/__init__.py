"""Models trained on historical fleet data. Training is distributed and deterministic."""
