"""Machine learning models for rent estimation, imputation, segmentation and topic modeling."""
