"""Models for fact table imputation and prediction, all trained on the cluster without sampling."""
